"""Transplant patients and their event-free survival."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.sources.tables import read_table

TIME = "efs_time"
EVENT = "efs"
STRATUM = "race_group"
CATEGORIES = [
    "race_group",
    "prim_disease",
    "dri_score",
    "conditioning",
    "donor_related",
    "graft_type",
]
CONDITIONS = ["diabetes", "cardiac", "obesity"]
MEASURES = [
    "age_at_hct",
    "donor_age",
    "comorbidity_score",
    "karnofsky_score",
    "hla_match",
    "year_hct",
]


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transplants")
