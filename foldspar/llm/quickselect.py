"""Select the top k rows of a large DataFrame without a full sort.

This is a multi-pivot version of Hoare's quickselect. Each round samples pivots from the remaining keys and counts
exactly how many keys fall below, at and above each. Only the bucket containing the k-th key is kept, so a hundred
billion rows take about seven rounds. No input rows are shuffled, and only pivots and their counts are collected.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.operators.ordering import Ordering

PIVOTS = 63


def _part(key: Column, pivots: Sequence[Column], offset: int = 0) -> Column:
    """Binary search the ascending pivots for the key's bucket: 2i + 1 at pivot i, or 2i between pivots i - 1 and i."""
    if not pivots:
        return F.lit(2 * offset)
    middle = len(pivots) // 2
    below = _part(key, pivots[:middle], offset)
    above = _part(key, pivots[middle + 1 :], offset + middle + 1)
    return (
        F.when(key < pivots[middle], below)
        .when(key > pivots[middle], above)
        .otherwise(2 * (offset + middle) + 1)
    )


def select_kth_key(
    df: DataFrame, order_by: Sequence[str], k: int, pivots: int = PIVOTS
) -> Column:
    """Return the k-th smallest (1-based) struct of the ``order_by`` columns as a literal. Nulls sort first.

    Duplicate keys count separately. The input is scanned twice per round, so it should be narrow and materialized.
    """
    key, remaining = F.col("key"), df.select(F.struct(*order_by).alias("key"))
    for round_no in count():
        sampled_rows = (
            remaining.orderBy(F.xxhash64(F.lit(round_no), key))
            .limit(pivots)
            .distinct()
            .orderBy(key)
            .collect()
        )
        if not sampled_rows or k < 1:
            raise ValueError("k must be between 1 and the number of rows")
        pivot_keys = [
            F.struct(*map(F.lit, row.key)).cast(remaining.schema["key"].dataType)
            for row in sampled_rows
        ]
        for bucket, size in sorted(
            remaining.groupBy(_part(key, pivot_keys).alias("part")).count().collect()
        ):
            if k <= size:
                break
            k -= size
        else:
            raise ValueError("k must be between 1 and the number of rows")
        pivot_index, is_pivot = divmod(bucket, 2)
        if is_pivot:
            return pivot_keys[pivot_index]
        remaining = (
            remaining.filter(key > pivot_keys[pivot_index - 1])
            if pivot_index
            else remaining
        )
        remaining = (
            remaining.filter(key < pivot_keys[pivot_index])
            if pivot_index < len(pivot_keys)
            else remaining
        )


def rank_top_k(
    df: DataFrame,
    order_by: Sequence[str],
    k: int,
    tie_break: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank the first k rows of a materialized DataFrame from 1. Other rows get null and are not sorted or shuffled.

    The unique column ``tie_break`` orders rows with equal keys and allows them to be spread across tasks.
    """
    unranked = df.withColumn(rank_col, F.lit(None).cast("bigint"))
    if k == 0:
        return unranked
    within_cutoff = F.struct(*order_by) <= select_kth_key(df, order_by, k)
    ranked = Ordering([*order_by, tie_break]).number(df.filter(within_cutoff), rank_col)
    return ranked.withColumn(
        rank_col, F.when(F.col(rank_col) <= k, F.col(rank_col))
    ).unionByName(unranked.filter(~within_cutoff))
