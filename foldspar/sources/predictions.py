"""Read the prediction log of earlier experiments. It is keyed by task, model, run and row, and may have duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.operators.blending import pivot_predictions
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import distinct_values
from foldspar.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    df = read_table(spark, data_dir, "stored_predictions").filter(F.col("task") == task)
    return df.select(
        F.col("row_id").alias("id"),
        "model_name",
        "run_no",
        "fold",
        "prediction",
        "scores",
    )


def _select_run_per_model(df: DataFrame, run_agg: Column) -> DataFrame:
    return lookup(
        df,
        df.groupBy("model_name").agg(run_agg.alias("run_no")),
        ["model_name", "run_no"],
        "left_semi",
    )


def _select_latest_runs(df: DataFrame) -> DataFrame:
    return _select_run_per_model(df, F.max("run_no"))


def read_all_runs(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Read deduplicated predictions for all runs of a task. ``id`` references a row in the task's source table."""
    return _read_prediction_log(spark, data_dir, task).dropDuplicates(
        ["id", "model_name", "run_no"]
    )


def read_first_runs(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Like :func:`read_all_runs`, but keep only the lowest ``run_no`` for each model."""
    return _select_run_per_model(
        _read_prediction_log(spark, data_dir, task), F.min("run_no")
    ).dropDuplicates(["id", "model_name"])


def read_latest_runs(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Like :func:`read_all_runs`, but keep only the highest ``run_no`` for each model."""
    return _select_latest_runs(
        _read_prediction_log(spark, data_dir, task)
    ).dropDuplicates(["id", "model_name"])


def pivot_latest_runs(
    spark: SparkSession,
    data_dir: str,
    task: str,
    models: Sequence[str],
    value_col: str = "prediction",
) -> DataFrame:
    """Pivot each model's latest run into one row per ``id`` and one column per model."""
    return pivot_predictions(
        _select_latest_runs(_read_prediction_log(spark, data_dir, task)),
        ["id"],
        "model_name",
        models,
        value_col,
    )


def list_model_names(spark: SparkSession, data_dir: str, task: str) -> list[str]:
    """List the models that have saved predictions for a task."""
    return distinct_values(_read_prediction_log(spark, data_dir, task), "model_name")
