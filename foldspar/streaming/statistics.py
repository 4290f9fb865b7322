"""Incremental profiles and target encodings. Each call processes all available data and returns the stored result.

Each micro-batch is reduced to counts, sums and min/max values, which merge with the stored aggregates in any order.
The stored table is the only state, so other jobs can read it and the query needs no state store.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.operators.joins import with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.profile import fits_signed_int
from foldspar.operators.reshape import melt
from foldspar.operators.target_encoding import TargetSums, Smoothed
from foldspar.sources.workspace import Workspace
from foldspar.streaming.upsert import UpsertTable, catch_up

# A per-row expression and an aggregate function that can also merge its own partial results, such as sum or min.
MergeableAggregate = tuple[Column, Callable[[str], Column]]


def maintain_aggregates(
    stream: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, MergeableAggregate],
    workspace: Workspace,
    name: str,
) -> DataFrame:
    """Maintain per-key aggregates in the table ``name``. Each micro-batch upserts only the keys it contains."""
    values_df = stream.select(
        *keys, *[expr.alias(stat) for stat, (expr, _) in stats.items()]
    )
    agg_exprs = [agg_func(stat).alias(stat) for stat, (_, agg_func) in stats.items()]
    table = UpsertTable(workspace, name, keys, values_df.schema)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        partial_aggs = pin(batch_df.groupBy(*keys).agg(*agg_exprs))
        return (
            partial_aggs.unionByName(table.read(partial_aggs.select(*keys)))
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    catch_up(values_df, table, merge_batch)
    return table.read()


def maintain_profile(
    stream: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Maintain counts, range, mean and integer type compatibility of numeric columns over all data received so far."""
    keys = [*group_by, "column_name"]
    value = F.col("value")
    stats = {
        "nulls": (value.isNull().cast("bigint"), F.sum),
        "non_nulls": (value.isNotNull().cast("bigint"), F.sum),
        "min_value": (value, F.min),
        "max_value": (value, F.max),
        "total": (value, F.sum),
        "all_whole": (F.rint(value) == value, F.bool_and),
    }
    stats_df = maintain_aggregates(
        melt(stream, columns, group_by, cast="double"),
        keys,
        stats,
        workspace,
        "profile",
    )
    return stats_df.select(
        *keys,
        "nulls",
        "non_nulls",
        "min_value",
        "max_value",
        F.try_divide("total", "non_nulls").alias("mean"),
        "all_whole",
        fits_signed_int(8).alias("fits_int8"),
        fits_signed_int(16).alias("fits_int16"),
    )


def maintain_encoder(
    stream: DataFrame,
    keys: Sequence[str],
    target_col: str,
    smoothing: float,
    workspace: Workspace,
) -> DataFrame:
    """Maintain the count ``n``, ``mean_target`` and smoothed target ``encoding`` per key over all labelled rows so far.

    Only counts and sums are stored. The global mean changes with every batch, so it is applied at read time
    to avoid rewriting every key in each batch.
    """
    stats = {
        "n": (F.lit(1).cast("bigint"), F.sum),
        "total": (F.col(target_col).cast("double"), F.sum),
    }
    stats_df = maintain_aggregates(
        stream.filter(F.isnotnull(target_col)), keys, stats, workspace, "encoder"
    )
    with_totals_df = with_group_stats(
        stats_df, [], {"_n": F.sum("n"), "_total": F.sum("total")}
    )
    key_sums = TargetSums(F.col("n"), F.col("total"))
    encoding = Smoothed(smoothing).encode(
        key_sums, TargetSums(F.col("_n"), F.col("_total"))
    )
    return with_totals_df.select(
        *keys, "n", key_sums.mean.alias("mean_target"), encoding.alias("encoding")
    )
