"""Lags, null filling and rolling statistics over an :class:`~foldspar.operators.ordering.Ordering`."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldspar.functions.numeric import clip
from foldspar.functions.statistics import correlation
from foldspar.operators.materialize import pin
from foldspar.operators.ordering import (
    Ordering,
    last_non_null,
    next_non_null,
    running_sum,
)
from foldspar.operators.ranks import with_average_rank


def fill_forward(
    df: DataFrame, ordering: Ordering, columns: Iterable[str]
) -> DataFrame:
    """Forward-fill nulls with the last non-null value in each column, with no limit on gap length."""
    return ordering.scan(df, {name: last_non_null(name) for name in columns})


def fill_backward(
    df: DataFrame, ordering: Ordering, columns: Iterable[str]
) -> DataFrame:
    """Backward-fill nulls with the next non-null value in each column."""
    return ordering.scan(df, {name: next_non_null(name) for name in columns})


def with_history(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    lags: Sequence[int] = (),
    spans: Sequence[int] = (),
) -> DataFrame:
    """Add lag and trailing mean features computed from preceding rows only.

    ``<column>_lag_<k>`` is the value ``k`` rows earlier. ``<column>_mean_<s>`` is the mean over the preceding
    ``s`` units of the integer order column, so gaps in that column leave fewer rows in the window.
    """

    def add_lag_features(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = {
            f"{name}_lag_{k}": F.lag(name, k).over(window)
            for name in columns
            for k in lags
        }
        exprs |= {
            f"{name}_mean_{s}": F.avg(name).over(window.rangeBetween(-s, -1))
            for name in columns
            for s in spans
        }
        return block_df.withColumns(exprs)

    return ordering.slide(df, add_lag_features, before=max([*lags, *spans]))


def interpolate(
    df: DataFrame, ordering: Ordering, value_col: str, output_col: str, index_col: str
) -> DataFrame:
    """Linearly interpolate nulls by row number, which is also added as ``index_col``.

    Trailing nulls in each series are forward-filled; leading nulls remain null.
    """
    point = F.when(
        F.isnotnull(value_col),
        F.struct(F.col(index_col).alias("at"), F.col(value_col).alias("value")),
    )
    bounds = ordering.scan(
        ordering.number(df, index_col),
        {"_from": last_non_null(point), "_to": next_non_null(point)},
    )
    fraction = F.try_divide(
        F.col(index_col) - F.col("_from.at"), F.expr("_to.at - _from.at")
    )
    interpolated = F.col("_from.value") + F.expr("_to.value - _from.value") * fraction
    return bounds.withColumn(
        output_col, F.coalesce(value_col, interpolated, "_from.value")
    ).drop("_from", "_to")


def with_rolling_moments(
    df: DataFrame, ordering: Ordering, value_col: str, before: int, after: int
) -> DataFrame:
    """Add ``window_n``, ``window_mean`` and the sample ``window_std`` of the non-null values in a rolling window.

    The window covers the current row, ``before`` preceding rows and ``after`` following rows, and is truncated
    at the series boundaries. Set ``after`` to -1 to end it at the previous row. Filter on ``window_n`` to require
    a minimum number of observations. Window sums are differences of two running sums, so the cost does not depend
    on the window size.
    """

    def add_rolling_sums(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        def frame_up_to(end_offset: int) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, end_offset)

        def rolling(agg_expr: Column) -> Column:
            return agg_expr.over(frame_up_to(after)) - F.coalesce(
                agg_expr.over(frame_up_to(-before - 1)), F.lit(0)
            )

        # Mean-centring keeps the running sums small but still leaves floating-point error. Track the start
        # of the latest run of equal values to detect constant windows exactly.
        mean = F.avg(value_col).over(frame_up_to(Window.unboundedFollowing))
        count = F.count(value_col)
        has_changed = F.col(value_col) != F.last(value_col, ignorenulls=True).over(
            frame_up_to(-1)
        )
        runs_df = block_df.withColumns(
            {"_centre": mean, "_run": F.when(has_changed, count.over(frame_up_to(-1)))}
        )
        x = F.col(value_col) - F.col("_centre")
        has_variance = F.max("_run").over(frame_up_to(after)) > count.over(
            frame_up_to(-before - 1)
        )
        sums = {
            "window_n": rolling(count),
            "_sum": rolling(F.sum(x)),
            "_squares": rolling(F.sum(x * x)),
        }
        return runs_df.withColumns({**sums, "_varied": has_variance})

    variance = "try_divide(greatest(_squares - try_divide(_sum * _sum, window_n), 0), window_n - 1)"
    stats_df = ordering.slide(df, add_rolling_sums, before, max(after, 0)).withColumns(
        {
            "window_mean": F.expr("_centre + try_divide(_sum, window_n)"),
            "window_std": F.expr(
                f"CASE WHEN window_n < 2 THEN null WHEN _varied THEN sqrt({variance}) ELSE 0 END"
            ),
        }
    )
    return stats_df.drop("_centre", "_run", "_sum", "_squares", "_varied")


def with_neighbor_mean(
    df: DataFrame, ordering: Ordering, value_col: str, before: int, after: int
) -> DataFrame:
    """Add the rolling non-null count ``neighbors`` and mean ``neighbor_mean``, excluding the current row."""
    count = F.col("window_n") - F.isnotnull(value_col).cast("int")
    total = F.col("window_mean") * F.col("window_n") - F.coalesce(value_col, F.lit(0))
    stats_df = with_rolling_moments(df, ordering, value_col, before, after)
    stats_df = stats_df.withColumns(
        {"neighbors": count.cast("int"), "neighbor_mean": F.try_divide(total, count)}
    )
    return stats_df.drop("window_n", "window_mean", "window_std")


def clip_to_rolling_band(
    df: DataFrame,
    ordering: Ordering,
    value_col: str,
    before: int,
    after: int,
    n_std: float,
) -> DataFrame:
    """Clip values to within ``n_std`` rolling standard deviations of the rolling mean.

    Adds ``lower_bound``, ``upper_bound`` and ``clipped``.
    """
    mean = F.col("window_mean")
    margin = n_std * F.col("window_std")
    stats_df = with_rolling_moments(df, ordering, value_col, before, after)
    bounds_df = stats_df.withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )
    clipped_df = bounds_df.withColumn(
        "clipped", clip(value_col, F.col("lower_bound"), F.col("upper_bound"))
    )
    return clipped_df.drop("window_n", "window_mean", "window_std")


def trend_and_seasonality(
    df: DataFrame, ordering: Ordering, value_col: str, period: int
) -> DataFrame:
    """Measure the trend and seasonality of each series, after dropping nulls.

    ``trend_r`` is the correlation between time and the rolling mean of the last ``period`` values, using only
    full windows (counted in ``windows``). ``seasonal_rho`` is the Spearman correlation between values exactly
    one period apart (counted in ``pairs``).
    """
    (time_col,) = ordering.order

    def add_lags(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        return block_df.withColumns(
            {
                "_full": F.lag(time_col, period - 1).over(window).isNotNull(),
                "_leaving": F.lag(value_col, period).over(window),
                "_then": F.max(value_col).over(window.rangeBetween(-period, -period)),
            }
        )

    # Accumulating incoming minus outgoing values gives the rolling sum up to a constant offset,
    # which does not affect the correlation.
    lags_df = ordering.slide(df.filter(F.isnotnull(value_col)), add_lags, before=period)
    levels = ordering.scan(
        lags_df,
        {
            "_level": running_sum(
                F.coalesce(F.col(value_col) - F.col("_leaving"), F.lit(0))
            )
        },
    )
    pairs_df = levels.withColumn("_now", F.when(F.isnotnull("_then"), F.col(value_col)))
    pairs_df = pin(pairs_df) if ordering.split else pairs_df
    for name in ("_now", "_then"):
        pairs_df = with_average_rank(
            pairs_df, name, f"{name}_rank", ordering.by, ordering.split
        )
    return pairs_df.groupBy(*ordering.by).agg(
        F.count_if("_full").alias("windows"),
        correlation(F.when(F.col("_full"), F.col("_level")), time_col).alias("trend_r"),
        F.count("_then").alias("pairs"),
        correlation("_now_rank", "_then_rank").alias("seasonal_rho"),
    )
