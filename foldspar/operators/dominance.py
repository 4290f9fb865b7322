"""Weighted 2D dominance sums, computed without materializing any pairs.

Points and queries are range-partitioned into buckets of bounded size by x, and again by y. A pair within one
x bucket is counted there. Any other pair is counted in the query's y bucket, where lower y buckets are represented
by one aggregate point per x bucket. Ties may span buckets, so a heavily skewed value is split too.
The cost is two sorts and O(n log n) counting.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted
from foldspar.operators.joins import with_group_stats
from foldspar.operators.materialize import pin

# A task holds one bucket in memory. Buckets exceed the minimum size only as needed to keep the aggregate points (one
# per pair of buckets) a small fraction of all rows.
MAX_SLAB_ROWS = 1_000_000
MIN_SLAB_ROWS = 150_000
_ITEMS_PER_SUMMED_POINT = 64

# Ties on y are broken by kind. Odd kinds are points; even kinds are queries.
_LOWER_BUCKETS = -1
_STRICT_QUERY = 0
_POINT = 1
_INCLUSIVE_QUERY = 2


def sum_dominance_weights(
    points: DataFrame,
    queries: DataFrame,
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each query, sum the ``weights`` of the points in its group with a greater ``x`` and a smaller ``y``.

    Both DataFrames must have non-null ``x`` and ``y`` columns. A query whose ``inclusive`` column is true also
    counts points with an equal ``y``. Other query columns are preserved.
    """
    query_kind = F.when(F.col("inclusive"), _INCLUSIVE_QUERY).otherwise(_STRICT_QUERY)
    query_items = queries.withColumns(
        {"_kind": query_kind, **{name: F.lit(0.0) for name in weights}}
    )
    point_items = points.select(*by, "x", "y", *weights, F.lit(_POINT).alias("_kind"))
    items = query_items.unionByName(point_items, allowMissingColumns=True).withColumn(
        "_turn", -F.col("x").cast("double")
    )

    num_items = items.count()
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    bucket_size = max(MIN_SLAB_ROWS, math.isqrt(_ITEMS_PER_SUMMED_POINT * num_items))
    num_buckets = max(math.ceil(num_items / MAX_SLAB_ROWS), num_items // bucket_size, 1)
    count_in_bucket = _make_bucket_counter(list(by), list(weights))
    if num_buckets == 1:
        partitioned = (
            items.repartition(parallelism, *by) if by else items.repartition(1)
        )
    else:
        # Range partitioning never splits equal keys, so hash all columns to spread items that share coordinates.
        tiebreaker = F.xxhash64(*map(quoted, items.columns))
        x_bucketed = items.repartitionByRange(
            num_buckets, *by, "_turn", F.pmod("_kind", F.lit(2)), "y", tiebreaker
        )
        x_bucketed = x_bucketed.withColumn("_x_slab", F.spark_partition_id())
        partial_sums = pin(x_bucketed.mapInArrow(count_in_bucket, x_bucketed.schema))
        y_bucketed = partial_sums.repartitionByRange(
            num_buckets, *by, "y", "_kind", "x", tiebreaker
        )
        y_bucketed = pin(y_bucketed.withColumn("_y_slab", F.spark_partition_id()))
        partitioned = y_bucketed.unionByName(
            _sum_lower_buckets(y_bucketed, weights, by), allowMissingColumns=True
        )
        partitioned = partitioned.withColumn(
            "_turn", F.col("_x_slab").cast("double")
        ).repartitionById(num_buckets, "_y_slab")
    return (
        partitioned.mapInArrow(count_in_bucket, partitioned.schema)
        .where("_kind % 2 = 0")
        .select(*queries.columns, *weights)
    )


def _sum_lower_buckets(
    items: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one point per (group, x bucket, y bucket) with that x bucket's total weight in lower y buckets."""
    weight_sums = [
        F.sum(F.when(F.col("_kind") == _POINT, F.col(name)).otherwise(0.0)).alias(name)
        for name in weights
    ]
    cells = with_group_stats(
        items.groupBy(*by, "_x_slab", "_y_slab").agg(*weight_sums),
        by,
        {"_top": F.max("_y_slab")},
    )
    window = Window.partitionBy(*by, "_x_slab").orderBy("_y_slab")
    cumulative = cells.withColumns(
        {
            "_until": F.coalesce(F.lead("_y_slab").over(window), "_top"),
            **{w: F.sum(w).over(window) for w in weights},
        }
    )
    return cumulative.where("_y_slab < _until").select(
        *by,
        *weights,
        "_x_slab",
        F.expr("explode(sequence(_y_slab + 1, _until)) AS _y_slab"),
        F.lit(-math.inf).alias("y"),
        F.lit(_LOWER_BUCKETS).alias("_kind"),
    )


def _make_bucket_counter(
    by: list[str], weights: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that computes dominance sums within one bucket.

    Each query accumulates the weights of the points in its bucket and group with a smaller ``_turn`` and lower y.
    """

    def count_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        bucket = pa.Table.from_batches(batches)
        sweep_key, y, kind = (
            bucket[name].to_numpy() for name in ("_turn", "y", "_kind")
        )
        group_ids = (
            bucket.select(by).to_pandas().groupby(by, dropna=False).ngroup().to_numpy()
            if by
            else np.zeros(len(y))
        )
        sums = np.column_stack([bucket[name].to_numpy() for name in weights])
        is_point = kind % 2 == 1
        # Groups are swept in ascending order but ranked in descending order, so weights never leak across groups.
        order = np.lexsort((is_point, sweep_key, group_ids))
        rank = np.empty(len(y), dtype=np.int64)
        rank[np.lexsort((kind, y, -group_ids))] = np.arange(len(y))
        sums[order] += (
            _sum_earlier_and_lower(rank[order], sums[order] * is_point[order, None])
            * ~is_point[order, None]
        )
        for i, name in enumerate(weights):
            bucket = bucket.set_column(
                bucket.schema.get_field_index(name),
                bucket.field(name),
                pa.array(sums[:, i]),
            )
        yield from bucket.to_batches()

    return count_in_bucket


def _sum_earlier_and_lower(rank: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each item, sum the weights of the preceding items that have a lower rank.

    Two ranks are ordered by their most significant differing bit. So for each bit, among the items that share
    all higher bits, those with the bit set accumulate the weights of preceding items with the bit unset.
    """
    positions = np.arange(len(rank))
    original_indices = positions
    sums = np.zeros_like(weights)
    for bit in reversed(range(len(rank).bit_length())):
        higher_bits = rank >> (bit + 1)
        is_set = (rank >> bit) & 1 == 1
        unset_weights = weights * ~is_set[:, None]
        prefix_sums = np.cumsum(unset_weights, axis=0) - unset_weights
        run_start = np.maximum.accumulate(
            np.where(np.diff(higher_bits, prepend=-1) != 0, positions, 0)
        )
        sums += (prefix_sums - prefix_sums[run_start]) * is_set[:, None]
        order = np.argsort(is_set, kind="stable")
        original_indices = original_indices[order]
        rank = rank[order]
        weights = weights[order]
        sums = sums[order]
    return sums[np.argsort(original_indices)]
