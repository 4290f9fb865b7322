"""Population stability index (PSI) for measuring each column's distribution drift from a baseline sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import bin_index
from foldspar.operators.materialize import collect_bounded
from foldspar.operators.ranks import distribution, quantile_arrays
from foldspar.operators.reshape import melt
from foldspar.session import run_concurrently

# Lower bound on a bin's share, which keeps the PSI finite when the bin is empty in one sample.
MIN_SHARE = 1e-6

# Round bin edges so that an edge falling on a data value equals it despite interpolation error.
_EDGE_DECIMALS = 9


def _quantile_bins(
    baseline_df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Column]:
    if not columns:
        return {}
    distribution_df = distribution(
        melt(baseline_df, columns, cast="double"), "value", ["column_name"]
    )
    quantiles_df = quantile_arrays(
        distribution_df, "value", [i / bins for i in range(1, bins)], ["column_name"]
    )
    edges_df = quantiles_df.select(
        "column_name",
        F.transform("quantiles", lambda edge: F.round(edge, _EDGE_DECIMALS)),
    )
    edges = dict(collect_bounded(edges_df, "numeric columns"))
    return {name: bin_index(name, edges.get(name, [])) for name in columns}


def stability_index(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    sample_col: str,
    baseline: str,
    comparisons: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """Compute the PSI of each non-empty comparison sample against ``baseline``, as labelled by ``sample_col``.

    Numeric columns are binned at the baseline's exact quantiles. Each category, however rare, gets its own bin, as
    does null. Returns one row per sample and ``column_name``, with ``bins`` (the number of bins populated in either
    sample), ``psi`` and ``unseen_share`` (the fraction of the sample's rows in bins that are empty in the baseline).
    Only counts are shuffled, and no raw column values are collected to the driver.
    """
    aggs = [
        F.count_if(F.col(sample_col) == name).alias(f"_n{i}")
        for i, name in enumerate([baseline, *comparisons])
    ]
    bin_exprs, sample_sizes = run_concurrently(
        df.sparkSession,
        lambda: _quantile_bins(
            df.filter(F.col(sample_col) == baseline), numeric_cols, bins
        ),
        lambda: df.agg(*aggs).first(),
    )
    long_df = melt(
        df,
        bin_exprs | {name: F.col(name) for name in categorical_cols},
        [sample_col],
        cast="string",
    )
    shares = [
        F.try_divide(f"_n{i}", F.lit(size)) for i, size in enumerate(sample_sizes)
    ]
    counts_df = (
        long_df.groupBy("column_name", "value").agg(*aggs).withColumn("p", shares[0])
    )
    pairs_df = melt(
        counts_df,
        dict(zip(comparisons, shares[1:], strict=True)),
        ["column_name", "p"],
        sample_col,
        "q",
    )
    p, q = (F.greatest(name, F.lit(MIN_SHARE)) for name in "pq")
    return (
        pairs_df.filter("p + q > 0")
        .groupBy(sample_col, "column_name")
        .agg(
            F.count("*").alias("bins"),
            F.sum((q - p) * F.log(q / p)).alias("psi"),
            F.expr("sum(if(p = 0, q, 0)) AS unseen_share"),
        )
    )
