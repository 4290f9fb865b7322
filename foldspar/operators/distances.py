"""Exact Kolmogorov-Smirnov (KS) distances: the maximum absolute difference between two CDFs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.distributions import normal_cdf, poisson_cdf
from foldspar.functions.statistics import varies
from foldspar.operators.joins import with_group_stats
from foldspar.operators.ranks import accumulate, distribution
from foldspar.operators.reshape import melt


def distances_to_fitted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's KS distance to normal and Poisson distributions fitted by the method of moments."""
    grouped = melt(df, columns, cast="double").groupBy("column_name", "value")
    counts = grouped.agg(F.count("value").alias("n"), F.sum("value").alias("sum"))
    value_dist = accumulate(counts, "value", ["column_name"], ["n", "sum"])
    value_dist = value_dist.withColumn("mean", F.try_divide("sum_total", "n_total"))
    sum_sq = F.when(varies("value"), F.expr("sum(n * pow(value - mean, 2))")).when(
        F.sum("n") > 0, 0.0
    )
    value_dist = with_group_stats(
        value_dist,
        ["column_name"],
        {"std": F.sqrt(F.try_divide(sum_sq, F.sum("n") - 1))},
    )
    cdfs = value_dist.withColumns(
        {
            "normal": normal_cdf(F.expr("try_divide(value - mean, std)")),
            "poisson_below": poisson_cdf(F.ceil("value") - 1, "mean"),
            "poisson": poisson_cdf("value", "mean"),
            "seen_below": F.expr("try_divide(n_upto - n, n_total)"),
            "seen": F.expr("try_divide(n_upto, n_total)"),
        }
    )
    # Both CDFs are non-decreasing, so the maximum difference occurs at or just below an observed value.
    return cdfs.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.max("mean").alias("mean"),
        F.max("std").alias("std"),
        F.expr(
            "max(greatest(abs(seen_below - normal), abs(seen - normal))) AS ks_normal"
        ),
        F.expr(
            "max(greatest(abs(seen_below - poisson_below), abs(seen - poisson))) AS ks_poisson"
        ),
    )


def two_sample_distances(
    df: DataFrame,
    columns: Sequence[str],
    sample_col: str,
    baseline: str,
    other_samples: Sequence[str],
) -> DataFrame:
    """Compute the KS distance ``ks`` between ``baseline`` and each of ``other_samples``, per column."""
    weights = {
        f"_in{i}": F.count_if(F.col(sample_col) == name)
        for i, name in enumerate([baseline, *other_samples])
    }
    value_dist = distribution(
        melt(df, columns, [sample_col], cast="double"),
        "value",
        ["column_name"],
        weights,
    )
    baseline_cdf, *other_cdfs = [
        F.try_divide(f"{name}_upto", f"{name}_total") for name in weights
    ]
    diffs = {
        name: F.abs(cdf - baseline_cdf)
        for name, cdf in zip(other_samples, other_cdfs, strict=True)
    }
    return (
        melt(value_dist, diffs, ["column_name"], sample_col, "ks")
        .groupBy(sample_col, "column_name")
        .agg(F.max("ks").alias("ks"))
    )
