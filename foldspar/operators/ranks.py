"""Exact ranks and quantiles for datasets of any size.

Rows are first aggregated into value counts, so ties add no cost, and the counts are then accumulated
across range buckets. Spark's built-in ``percentile`` holds all distinct values of a group in one task.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.numeric import constant
from foldspar.operators.joins import lookup, lookup_all
from foldspar.operators.materialize import pin
from foldspar.operators.ordering import Ordering, group_sum, running_sum
from foldspar.operators.reshape import melt

# Probabilities are represented as fractions, so a quantile that falls on a data value returns exactly that value.
_MAX_PROBABILITY_DENOMINATOR = 10**6


def distribution(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its row count ``n`` and any extra ``weights``.

    Each weight ``w`` must be an additive aggregate. The result also includes ``w_upto``, its cumulative sum
    through the current value, and ``w_total``, its group total.
    """
    weights = {"n": F.count("*"), **(weights or {})}
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(*[w.alias(name) for name, w in weights.items()])
    )
    return accumulate(counts_df, value_col, by, list(weights))


def accumulate(
    counts_df: DataFrame, value_col: str, by: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Build a :func:`distribution` from a DataFrame that already has one row per group and value."""
    scans = {f"{name}_upto": running_sum(name) for name in weight_cols}
    scans |= {f"{name}_total": group_sum(name) for name in weight_cols}
    return Ordering([value_col], by).scan(counts_df, scans)


def mid_rank(weight_col: str = "n") -> Column:
    """Return the average one-based rank of the rows tied at each value of a distribution."""
    return F.col(f"{weight_col}_upto") - (F.col(weight_col) - 1) / 2


def with_average_rank(
    df: DataFrame, value_col: str, name: str, by: Sequence[str] = (), split: bool = True
) -> DataFrame:
    """Add each value's ascending rank within its group. Ties get their average rank and nulls get a null rank.

    Disable ``split`` only if every group is known to fit in a single task.
    """
    if split:
        return lookup(
            df,
            distribution(df, value_col, by).select(
                *by, value_col, mid_rank().alias(name)
            ),
            [*by, value_col],
        )
    window = Window.partitionBy(*by).orderBy(F.asc_nulls_last(value_col))
    return df.withColumn(
        name,
        F.when(
            F.isnotnull(value_col),
            (F.rank().over(window) + F.count("*").over(window)) / 2,
        ),
    )


def with_column_ranks(
    df: DataFrame,
    outputs: Mapping[str, str],
    by: Sequence[str] = (),
    flags: Mapping[str, Column] | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """Rank multiple numeric columns with a single sort. ``outputs`` maps each output column to its input column.

    ``rank`` overrides the default average rank with any expression over the distribution. It can reference
    each of the ``flags`` as a weight that counts the rows where the flag is true.
    """
    flags, group_cols = flags or {}, [*by, "column_name"]
    long_df = melt(
        df.withColumns(flags), list(outputs.values()), [*by, *flags], cast="double"
    )
    dist_df = distribution(
        long_df, "value", group_cols, {name: F.count_if(name) for name in flags}
    )
    ranks_df = pin(
        dist_df.select(
            *group_cols, "value", (mid_rank() if rank is None else rank).alias("_rank")
        )
    )
    lookups = [
        (
            ranks_df.filter(F.col("column_name") == name)
            .drop("column_name")
            .toDF(*by, name, output),
            [*by, name],
        )
        for output, name in outputs.items()
    ]
    return lookup_all(df, lookups)


def _to_fraction(probability: float) -> Fraction:
    if not 0 <= probability <= 1:
        raise ValueError(f"probability {probability} is not between 0 and 1")
    return Fraction(probability).limit_denominator(_MAX_PROBABILITY_DENOMINATOR)


def _interpolate_quantile(
    lower: Column, upper: Column, numerator: Column | int, denominator: int
) -> Column:
    """Build an aggregate that interpolates the quantile at ``numerator / denominator`` between its adjacent values."""
    return lower + (upper - lower) * (
        (F.max("n_total") - 1) * numerator % denominator / denominator
    )


def quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate for the exact quantile of a distribution, using linear interpolation."""
    numerator, denominator = _to_fraction(probability).as_integer_ratio()
    position = f"(n_total - 1) * {numerator}"
    lower = F.min(
        F.when(F.expr(f"n_upto * {denominator} > {position}"), F.col(value_col))
    )
    upper = F.min(
        F.when(F.expr(f"(n_upto - 1) * {denominator} >= {position}"), F.col(value_col))
    )
    return _interpolate_quantile(
        lower.cast("double"), upper.cast("double"), numerator, denominator
    )


def within_quantiles(lower: float, upper: float) -> Column:
    """Check whether each value of a distribution lies between two of its group's quantiles, inclusive."""
    a, b = _to_fraction(lower).as_integer_ratio()
    c, d = _to_fraction(upper).as_integer_ratio()
    return F.expr(
        f"(n_upto - 1) * {b} >= (n_total - 1) * {a} AND (n_upto - n) * {d} <= (n_total - 1) * {c}"
    )


def quantile_arrays(
    dist_df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``quantiles`` array for each group of a distribution, in ascending order of probability.

    Each value is matched only to adjacent quantiles, so computing hundreds costs no more than computing one.
    """
    fractions = sorted(set(map(_to_fraction, probabilities)))
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    if denominator > _MAX_PROBABILITY_DENOMINATOR:
        raise ValueError(
            f"the probabilities have no common denominator up to {_MAX_PROBABILITY_DENOMINATOR}"
        )
    requested_steps = constant(
        [int(fraction * denominator) for fraction in fractions], "array<bigint>"
    )
    # Positions are in steps of 1/denominator. A value contributes to the quantiles strictly between start and end.
    start = F.expr(f"(n_upto - n - 1) * {denominator}")
    end = F.expr(f"n_upto * {denominator}")
    max_index = F.expr("n_total - 1")
    is_candidate = F.pmod(end, F.greatest(max_index, F.lit(1))) < end - start
    matching_steps = F.filter(
        requested_steps,
        lambda step: (start < step * max_index) & (step * max_index < end),
    )
    bounds_df = dist_df.filter(is_candidate).withColumn(
        "_step", F.explode(matching_steps)
    )
    lower = F.min(value_col).cast("double")
    upper = F.max(value_col).cast("double")
    quantiles_df = bounds_df.groupBy(*by, "_step").agg(
        _interpolate_quantile(lower, upper, F.col("_step"), denominator).alias(
            "_quantile"
        )
    )
    return quantiles_df.groupBy(*by).agg(
        F.sort_array(F.collect_list("_quantile")).alias("quantiles")
    )


def exact_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float]:
    """Return a column's exact quantiles in ascending order, or an empty list if it has no non-null values."""
    return (
        quantile_arrays(distribution(df, value_col), value_col, probabilities)
        .first()
        .quantiles
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of multiple columns in one pass using mergeable sketches, without shuffling the rows.

    Returns one row per column that has non-null values: ``column_name``, its exact count ``n`` and ``quantiles``.
    """
    # Use half the allowed error to leave room for rounding ranks to integers.
    accuracy = math.ceil(2 / rank_error)
    probability_array = constant(list(probabilities), "array<double>")
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.percentile_approx(
                F.col(name).cast("double"), probability_array, accuracy
            ).alias("quantiles"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .filter("n > 0")
    )
