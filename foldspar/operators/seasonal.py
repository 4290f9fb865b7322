"""Seasonality in daily panel data: shares of daily totals, calendar effects and cycles.

Panel rows are only aggregated and joined. Window functions and arrays are restricted to tables with one row
per date, whose size is bounded by the date range regardless of the number of series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.calendar import days_since, iso_weekday, month_day, wave
from foldspar.functions.numeric import all_of, clip
from foldspar.operators.joins import lookup, lookup_all, with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.moments import moments
from foldspar.operators.ordering import Ordering
from foldspar.operators.reshape import melt
from foldspar.operators.stages import Stage, State
from foldspar.session import run_concurrently


def with_share(
    df: DataFrame, value_col: str, by: Sequence[str], name: str = "share"
) -> DataFrame:
    """Add each value's share of its group total, or null if the total is zero."""
    return with_group_stats(df, by, {name: F.sum(value_col)}).withColumn(
        name, F.try_divide(value_col, name)
    )


def reconstruct_gaps(
    df: DataFrame,
    date_col: str,
    value_col: str,
    incomplete_dims: Sequence[str],
    complete_dims: Sequence[str] = (),
) -> DataFrame:
    """Impute null values as the daily total multiplied by one share per dimension.

    A member of a dimension in ``incomplete_dims`` is fully observed on a date if none of its values is null.
    To avoid bias from missing values, each dimension's shares are computed from the rows that are fully
    observed in the other incomplete dimensions. Adds ``share`` (the product of the per-dimension shares),
    the estimated ``day_total`` and ``filled``.
    """
    dims = [*incomplete_dims, *complete_dims]
    nulls = df.filter(F.isnull(value_col))
    null_counts = [
        (
            nulls.groupBy(date_col, d).agg(F.count("*").alias(f"_gaps_{d}")),
            [date_col, d],
        )
        for d in incomplete_dims
    ]
    flagged_df = lookup_all(df, null_counts)

    def sum_fully_observed(dimension: str) -> Column:
        is_fully_observed = all_of(
            F.isnull(f"_gaps_{other}")
            for other in incomplete_dims
            if other != dimension
        )
        return F.sum(F.when(is_fully_observed, F.col(value_col))).alias(
            f"_part_{dimension}"
        )

    # Compute daily totals and per-dimension subtotals in one pass; _level identifies the grouping dimension.
    level = F.concat_ws("", *[F.when(F.grouping(d) == 0, d) for d in dims]).alias(
        "_level"
    )
    grouped = flagged_df.groupingSets(
        [[date_col], *[[date_col, d] for d in dims]], date_col, *dims
    )
    sums = pin(grouped.agg(level, *map(sum_fully_observed, dims)))
    totals = sums.filter("_level = ''").select(
        date_col, *[F.col(f"_part_{d}").alias(f"_whole_{d}") for d in dims]
    )
    subtotals = [
        (
            sums.filter(F.col("_level") == d).select(date_col, d, f"_part_{d}"),
            [date_col, d],
        )
        for d in dims
    ]

    share = F.lit(1.0)
    for d in dims:
        share *= F.try_divide(F.coalesce(f"_part_{d}", F.lit(0.0)), f"_whole_{d}")
    shares_df = lookup_all(df, [(totals, [date_col]), *subtotals]).select(
        *df.columns, share.alias("share")
    )
    observed_share = F.sum(F.when(F.isnotnull(value_col), F.col("share")))
    result_df = with_group_stats(
        shares_df,
        [date_col],
        {"day_total": F.try_divide(F.sum(value_col), observed_share)},
    )
    return result_df.withColumn(
        "filled", F.coalesce(value_col, F.col("share") * F.col("day_total"))
    )


def remove_effect(
    df: DataFrame,
    value_col: str,
    period: Column,
    output_col: str,
    tail_prob: float = 0.0,
) -> DataFrame:
    """Subtract the mean over dates in the same ``period``, such as the weekday. Expects one row per date.

    If ``tail_prob`` is set, the mean is winsorized at the ``tail_prob`` and ``1 - tail_prob`` quantiles.
    """
    period_window = Window.partitionBy(period)
    clipped = F.col(value_col)
    if tail_prob:
        df = df.withColumn(
            "_limits",
            F.percentile(value_col, [tail_prob, 1 - tail_prob]).over(period_window),
        )
        clipped = clip(value_col, F.col("_limits")[0], F.col("_limits")[1])
    return df.withColumn(
        output_col, F.col(value_col) - F.avg(clipped).over(period_window)
    ).drop("_limits")


@dataclass(frozen=True)
class SeasonalTotal(Stage):
    """Forecast the daily total as the sum of a level, weekday and month-day effects, and a low-frequency sinusoid.

    Each component is fitted on the residuals of the previous ones. The level is the mean of the yearly means,
    and effects not seen during fitting default to zero.
    """

    date: str
    value: str
    wave_days: float
    wave_origin: str = "1970-01-01"
    output: str = "day_total"

    handles_groups = False

    def learn(self, df: DataFrame, by: list[str]) -> State:
        daily_df = (
            df.filter(F.isnotnull(self.value))
            .groupBy(self.date)
            .agg(F.sum(self.value).alias("_total"))
        )
        daily_df = remove_effect(
            daily_df, "_total", F.year(self.date), "_rest"
        ).withColumns(self._periods())
        for name in self._periods():
            daily_df = daily_df.withColumn(
                f"{name}_effect", F.avg("_rest").over(Window.partitionBy(name))
            )
            daily_df = daily_df.withColumn(
                "_rest", F.col("_rest") - F.col(f"{name}_effect")
            )
        daily_df = pin(daily_df)
        yearly_means = daily_df.groupBy(F.year(self.date)).agg(
            F.avg("_total").alias("_mean")
        )
        level, residual_moments = run_concurrently(
            df.sparkSession,
            lambda: yearly_means.agg(F.avg("_mean")).first()[0],
            lambda: moments(daily_df, [*self._wave(), "_rest"]),
        )
        fit = residual_moments and residual_moments.least_squares([0, 1], 2)
        effects = {
            name: daily_df.select(name, f"{name}_effect").distinct()
            for name in self._periods()
        }
        return {
            **effects,
            "level": level,
            "wave": [float(fit.intercept), *fit.weights.tolist()] if fit else [0.0] * 3,
        }

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        periods = self._periods()
        intercept, cos_weight, sin_weight = state["wave"]
        cos, sin = self._wave()
        total = F.lit(state["level"]) + intercept + cos_weight * cos + sin_weight * sin
        for name in periods:
            total += F.coalesce(f"{name}_effect", F.lit(0.0))
        joined_df = lookup_all(
            df.withColumns(periods), [(state[name], [name]) for name in periods]
        )
        return joined_df.select(*df.columns, total.alias(self.output))

    def lineage(self) -> dict[str, list[str]]:
        return {self.output: [self.date]}

    def _periods(self) -> dict[str, Column]:
        return {"_weekday": iso_weekday(self.date), "_month_day": month_day(self.date)}

    def _wave(self) -> tuple[Column, Column]:
        return wave(days_since(self.date, self.wave_origin) / self.wave_days)


@dataclass(frozen=True)
class RecurringShare(Stage):
    """Estimate a series' share of the daily total as its mean share on the same month and day every ``years`` years."""

    date: str
    value: str
    series: Sequence[str]
    years: int = 2
    output: str = "share"

    def learn(self, df: DataFrame, by: list[str]) -> State:
        shares_df = with_share(
            df.filter(F.isnotnull(self.value)), self.value, [*by, self.date], "_share"
        )
        grouped = shares_df.groupBy(*by, *self.series, self._slot().alias("_slot"))
        return {"shares": grouped.agg(F.avg("_share").alias(self.output))}

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        keyed_df = df.withColumn("_slot", self._slot())
        return lookup(keyed_df, state["shares"], [*by, *self.series, "_slot"]).drop(
            "_slot"
        )

    def lineage(self) -> dict[str, list[str]]:
        return {self.output: [self.date, *self.series]}

    def _slot(self) -> Column:
        """Encode the date as a YMMDD integer key, where Y is the year modulo ``years``."""
        year_in_cycle = F.pmod(F.year(self.date), F.lit(self.years))
        return (
            year_in_cycle * 10_000 + F.month(self.date) * 100 + F.dayofmonth(self.date)
        )


def strongest_cycles(
    df: DataFrame, date_col: str, value_col: str, dims: Sequence[str], n_peaks: int = 3
) -> DataFrame:
    """Return the dominant Fourier components of the daily share of each member of each dimension.

    Dates with a non-zero total are numbered consecutively, and a member with no row on one of those dates
    has a share of zero. Component ``k`` completes ``k`` cycles over the full set of dates.
    """
    non_null_df = df.filter(F.isnotnull(value_col))
    totals = (
        non_null_df.groupBy(date_col)
        .agg(F.sum(value_col).alias("_total"))
        .filter("_total != 0")
    )
    days = pin(Ordering([date_col]).number(totals, "_day"))
    n_days = days.count()

    long_df = melt(
        non_null_df, dims, [date_col, value_col], "dimension", "member", cast="string"
    )
    daily_df = lookup(
        long_df.groupBy("dimension", "member", date_col).agg(
            F.sum(value_col).alias("_part")
        ),
        days,
        [date_col],
        "inner",
    )
    series_df = daily_df.groupBy("dimension", "member").agg(
        F.expr("collect_list(struct(_day - 1, _part / _total)) AS _points")
    )

    @F.arrow_udf("array<struct<k: int, magnitude: double>>")
    def find_spectral_peaks(batch: pa.Array) -> pa.Array:
        peaks = []
        for points in batch:
            shares = np.zeros(n_days)
            shares[points.values.field(0).to_numpy()] = points.values.field(
                1
            ).to_numpy()
            magnitudes = np.abs(np.fft.rfft(shares))[: (n_days + 1) // 2]
            peak_indices = 1 + np.argsort(-magnitudes[1:], kind="stable")[:n_peaks]
            peaks.append(
                [{"k": int(k), "magnitude": magnitudes[k]} for k in peak_indices]
            )
        return pa.array(
            peaks, pa.list_(pa.struct({"k": pa.int32(), "magnitude": pa.float64()}))
        )

    return series_df.select(
        "dimension", "member", F.posexplode(find_spectral_peaks("_points"))
    ).selectExpr(
        "dimension",
        "member",
        "pos + 1 AS peak_rank",
        "col.k",
        f"{n_days} / col.k AS period",
        "col.magnitude",
    )
