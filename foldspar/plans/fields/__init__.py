"""Field samples labelled with the recommended fertilizer."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.sources.tables import read_table

TABLE = "field_samples"
LABEL = "fertilizer"
SUBGROUP = ["soil_type", "crop_type"]
MEASUREMENTS = [
    "temperature",
    "humidity",
    "moisture",
    "nitrogen",
    "potassium",
    "phosphorous",
]

# Fertilizer class labels, in the order used by all class score arrays.
CLASSES = ["11-22-11", "16-16-8", "24-6", "Bexamin", "Dovrite", "Kezphos", "Ulmgrow"]


def read_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)
