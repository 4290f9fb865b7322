"""Survey responses from students and workers about their circumstances and depression."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.sources.tables import read_table

TABLE = "survey_answers"
LABEL = "depression"


def read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)
