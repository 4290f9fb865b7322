"""Hooks that transform each split's training rows. Held-out rows are left unchanged to avoid biasing the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import clip
from foldspar.models.validation import FINAL, FOLD, SPLIT, Hook
from foldspar.operators.aggregates import keep_group_minimum
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.operators.ranks import distribution, quantile
from foldspar.operators.survival import survival_curve


def clip_to_quantiles(target: str, low: float = 0.0, high: float = 1.0) -> Hook:
    """Clip a column to the ``low`` and ``high`` quantiles of each training set."""

    def hook(rows: DataFrame) -> DataFrame:
        grouped = distribution(rows, target, [SPLIT]).groupBy(SPLIT)
        bounds = pin(
            grouped.agg(
                quantile(target, low).alias("_low"),
                quantile(target, high).alias("_high"),
            )
        )
        clipped_df = lookup(rows, bounds, [SPLIT]).withColumn(
            target, clip(target, F.col("_low"), F.col("_high"))
        )
        return clipped_df.drop("_low", "_high")

    return hook


def drop_rows(excluded_keys: DataFrame) -> Hook:
    """Drop rows whose keys appear in ``excluded_keys``, such as those flagged as noise."""
    return lambda rows: lookup(rows, excluded_keys, excluded_keys.columns, "left_anti")


def keep_smallest_of_duplicates(inputs: Sequence[str], target: str) -> Hook:
    """Among training rows with duplicate inputs, keep those with the minimum target."""
    return lambda rows: keep_group_minimum(rows, [SPLIT, *inputs], target).select(
        rows.columns
    )


def add_survival_targets(time: str, event: str) -> Hook:
    """Add ``survival`` and ``hazard`` at each row's time, from curves fitted only on its training set."""
    return lambda rows: lookup(
        rows, pin(survival_curve(rows, time, event, [SPLIT])), [SPLIT, time]
    )


def only_earlier_folds(rows: DataFrame) -> DataFrame:
    """For time-ordered folds, train each split on earlier folds (expanding window) and the final model on all folds.

    Do not combine this with a model's target encoders: they are fitted before any hook and would leak later folds.
    """
    return rows.filter(f"{FOLD} IS NULL OR {FOLD} < {SPLIT} OR {SPLIT} = {FINAL}")
