"""Readers and target transforms for the workout calories dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName, clip
from foldspar.sources.tables import read_table

TABLE = "workouts"
INPUT_COLUMNS = ["age", "height", "weight", "duration", "heart_rate", "body_temp"]

# Models are evaluated on relative error, so they are trained on ln(1 + calories).
LOG_TARGET = "log_calories"


def read_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def read_labelled_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workouts with positive calories from all sources and add the log target."""
    return (
        read_workouts(spark, data_dir)
        .filter("calories > 0")
        .withColumn(LOG_TARGET, F.log1p("calories"))
    )


def to_calories(log_prediction: ColumnOrName) -> Column:
    """Invert the log transform, clipping the result to a minimum of one calorie."""
    return clip(F.expm1(log_prediction), low=1.0)
