"""Goodness-of-fit test of a column against an equal-sized sample from its fitted distribution.

The standard p-value of this test is too large, because fitting has already made the two samples similar. A parametric
bootstrap repeats the whole procedure, including the fit, on simulated samples, which maintains the significance level.

The test only needs value counts. These are multinomial, so a task samples them directly, which is equivalent to drawing
every value but takes time independent of the row count. Fits use exact integer sums, and each column and replicate has
its own seed, so the samples do not depend on partitioning.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.distributions import kolmogorov_p_value
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.operators.ranks import accumulate
from foldspar.operators.reshape import melt
from foldspar.operators.splits import DEFAULT_SEED

FAMILIES = ("poisson", "normal")

# Values more than this many standard deviations from the mean have a total probability below 1e-30.
_TAIL_DEVIATIONS = 14

MAX_VALUES = 1 << 24


class Fit(NamedTuple):
    """A distribution over the integers, fitted to ``n`` values."""

    family: str
    n: int
    mean: float
    variance: float

    @classmethod
    def of_sums(
        cls, family: str, n: int, total: Decimal, sum_squares: Decimal
    ) -> "Fit":
        return cls(
            family, n, int(total) / n, (n * int(sum_squares) - int(total) ** 2) / n**2
        )

    def refitted(self, values: np.ndarray, counts: np.ndarray) -> "Fit":
        mean = np.average(values, weights=counts)
        return self._replace(
            mean=mean, variance=np.average((values - mean) ** 2, weights=counts)
        )

    def draw(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values among ``n`` independent draws and their counts."""
        variance = self.mean if self.family == "poisson" else self.variance
        if not variance:
            return np.array([round(self.mean)]), np.array([self.n])
        half_width = math.ceil(_TAIL_DEVIATIONS * (math.sqrt(variance) + 2))
        if 2 * half_width > MAX_VALUES:
            raise ValueError(
                f"a fitted distribution spans over {MAX_VALUES} values; use a larger step"
            )
        values = round(self.mean) + np.arange(-half_width, half_width + 1)
        if self.family == "poisson":
            values = values[values >= 0]
            log_weights = np.r_[0.0, np.cumsum(np.log(self.mean / values[1:]))]
        else:
            log_weights = -((values - self.mean) ** 2) / (2 * variance)
        weights = np.exp(log_weights - log_weights.max())
        counts = rng.multinomial(self.n, weights / weights.sum())
        return values[counts > 0], counts[counts > 0]

    def repeat_test(self, rng: np.random.Generator) -> int:
        """Run one bootstrap replicate: sample, refit, sample again and return the KS distance in rows."""
        values, counts = self.draw(rng)
        refit_values, refit_counts = self.refitted(values, counts).draw(rng)
        _, indices = np.unique(np.r_[values, refit_values], return_inverse=True)
        return int(
            np.abs(np.bincount(indices, np.r_[counts, -refit_counts]).cumsum()).max()
        )


def compare_with_fitted_sample(
    df: DataFrame,
    columns: Sequence[str],
    family: str = "poisson",
    repeats: int = 99,
    step: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``observed`` and ``drawn`` counts for each ``column_name`` and ``value`` in either sample.

    Every row also has its column's Kolmogorov-Smirnov distance ``ks``, the standard ``p_value`` and ``bootstrap_p``.
    Values are rounded to whole units of ``step``, which for a normal distribution should be the measurement resolution.
    Nulls are excluded, as is any column with no values or, for a Poisson distribution, with a non-positive mean.
    """
    if family not in FAMILIES or repeats < 1 or step <= 0:
        raise ValueError(
            f"repeats and step must be positive, and the family one of {', '.join(FAMILIES)}"
        )

    def iter_trials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Fit, np.random.Generator]]:
        for batch in batches:
            for name, *sums, repeat in zip(*batch.to_pydict().values(), strict=True):
                yield name, Fit.of_sums(family, *sums), np.random.default_rng(
                    [seed, zlib.crc32(name.encode()), repeat]
                )

    def draw_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, fit, rng in iter_trials(batches):
            values, counts = fit.draw(rng)
            yield pa.record_batch(
                {"column_name": [name] * len(values), "value": values, "drawn": counts}
            )

    def run_bootstrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, fit, rng in iter_trials(batches):
            yield pa.record_batch(
                {"column_name": [name], "chance_gap": [fit.repeat_test(rng)]}
            )

    by = ["column_name"]
    melted = melt(
        df, {name: F.rint(F.col(name) / step) for name in columns}, cast="bigint"
    ).filter("value IS NOT NULL")
    observed = pin(melted.groupBy(*by, "value").agg(F.count("*").alias("observed")))
    weighted = F.col("observed").cast("decimal(38, 0)") * F.col("value")
    sums = {
        "n": F.col("observed"),
        "total": weighted,
        "squares": weighted * F.col("value"),
    }
    fits = observed.groupBy(*by).agg(
        *[F.sum(term).alias(name) for name, term in sums.items()]
    )
    fits = pin(fits.filter("total > 0") if family == "poisson" else fits)

    drawn = fits.withColumn("repeat", F.lit(0)).mapInArrow(
        draw_samples, "column_name string, value bigint, drawn bigint"
    )
    value_counts = pin(observed.join(drawn, [*by, "value"], "full").fillna(0))
    cumulative_counts = accumulate(
        value_counts, "value", by, ["observed", "drawn"]
    ).groupBy(*by)
    ks_stats = cumulative_counts.agg(
        F.expr("max(abs(observed_upto - drawn_upto)) AS gap"),
        F.sum("observed").alias("n"),
    )

    replicates = fits.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    )
    num_partitions = min(repeats, df.sparkSession.sparkContext.defaultParallelism)
    bootstrap_stats = replicates.repartition(num_partitions, "repeat").mapInArrow(
        run_bootstrap, "column_name string, chance_gap bigint"
    )
    exceedances = (
        bootstrap_stats.join(ks_stats, by)
        .groupBy(*by, "gap", "n")
        .agg(F.expr("count_if(chance_gap >= gap) AS as_wide"))
    )
    results = exceedances.select(
        *by,
        F.expr("gap / n AS ks"),
        kolmogorov_p_value(F.expr("gap / sqrt(2 * n)")).alias("p_value"),
        ((1 + F.col("as_wide")) / (1 + repeats)).alias("bootstrap_p"),
    )
    return lookup(value_counts, results, by, "inner")
