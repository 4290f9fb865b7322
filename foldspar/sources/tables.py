"""Read, filter and union input tables. By convention, the ``src`` column identifies each row's source file.

``train`` rows are labelled, ``test`` rows require predictions, and ``org`` rows come from an older
labelled file that can supplement training but is never used for evaluation.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import all_known


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def filter_by_source(rows: DataFrame, *sources: str) -> DataFrame:
    """Return rows whose ``src`` is one of the given sources."""
    return rows.filter(F.col("src").isin(*sources))


def train_rows(rows: DataFrame, *required: str) -> DataFrame:
    """Return training rows with no missing values in the required columns."""
    return rows.filter((F.col("src") == "train") & all_known(*required))


def union_sources(
    sources: Mapping[str, DataFrame], source_col: str = "src"
) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``source_col``. Missing columns are null."""
    tagged_dfs = [
        df.withColumn(source_col, F.lit(name)) for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
