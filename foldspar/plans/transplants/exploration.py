"""Exploratory analysis of missing values and column associations in the patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.operators import association, profile
from foldspar.plans import job
from foldspar.plans.transplants import (
    CATEGORIES,
    CONDITIONS,
    EVENT,
    MEASURES,
    TIME,
    read_patients,
)
from foldspar.sources.tables import train_rows


def _read_lowercased_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(read_patients(spark, data_dir)).withColumns(
        {c: F.lower(c) for c in [*CATEGORIES, *CONDITIONS]}
    )


@job
def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each combination of null columns with its frequency and event rate."""
    patients = train_rows(read_patients(spark, data_dir))
    return profile.null_patterns(
        patients, [*CATEGORIES, *CONDITIONS, *MEASURES], {"event_rate": F.avg(EVENT)}
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among the numeric columns and survival time."""
    return association.correlations(
        train_rows(read_patients(spark, data_dir)), [*MEASURES, TIME]
    )


@job
def chi_square_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests among the categorical columns, the event and the ``hla_match`` null flag."""
    patients = _read_lowercased_train(spark, data_dir).withColumn(
        "hla_missing", F.isnull("hla_match")
    )
    return association.chi_square_tests(
        patients, [*CATEGORIES, *CONDITIONS, EVENT, "hla_missing"]
    )


@job
def kruskal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests on ages, scores and survival time across the levels of each categorical column."""
    numeric_cols = [
        "age_at_hct",
        "donor_age",
        "comorbidity_score",
        "karnofsky_score",
        TIME,
    ]
    return association.kruskal_tests(
        _read_lowercased_train(spark, data_dir), CATEGORIES, numeric_cols
    )
