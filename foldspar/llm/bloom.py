"""Bloom filters that prune non-matching rows before a join's shuffle, for any number of build-side keys.

A single size-limited filter holds a few million keys. Beyond that, the probe-side files are split into batches, each
with a filter of only the keys that occur in it. Batches are filtered sequentially, so a task never holds more than
one filter. Every file is then read twice, whereas sharding the filters by key would require a full scan per shard.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted
from foldspar.operators.joins import lookup, unique_column_name
from foldspar.operators.materialize import collect_bounded, pin, release

# A filter uses one 64-bit word per four keys, so it takes 16 MB at this limit.
MAX_FILTER_KEYS = 1 << 23


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows matching a materialized table, plus a few false positives. Key names and types must match."""
    return split_by_match(rows, table, keys, with_others=False)[0]


def split_by_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], with_others: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows that pass :func:`bloom_prefilter` and, if ``with_others`` is set, the remaining rows."""
    key_count = table.count()
    if key_count <= MAX_FILTER_KEYS:
        might_match = _build_bloom_filter(table, keys, key_count)
        return rows.filter(might_match), (
            rows.filter(~might_match) if with_others else None
        )
    flag = unique_column_name(rows, "_passes")
    source = rows if _is_file_scan(rows) else pin(rows)
    batches = (
        batch.withColumn(flag, might_match)
        for batch, might_match in _file_batches_with_filters(source, table, keys)
    )
    flagged = reduce(
        DataFrame.union,
        [
            pin(batch if with_others else batch.filter(flag), [flag])
            for batch in batches
        ],
    )
    if source is not rows:
        release(source)
    return flagged.filter(flag).drop(flag), (
        flagged.filter(~F.col(flag)).drop(flag) if with_others else None
    )


def _build_bloom_filter(
    table: DataFrame, keys: Sequence[str], key_count: int
) -> Column:
    """Build a Bloom filter over the table's ``key_count`` keys and return its membership predicate."""
    num_words = key_count // 4 + 1
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(f"int(pmod({hash_sql}, {num_words}))")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    word_masks = (
        table.sparkSession.range(num_words)
        .selectExpr("id", "0L AS bits")
        .union(table.select(word_index, mask))
    )
    words = word_masks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bloom = pin(
        words.agg(
            F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias("words")
        )
    )
    return bloom.scalar()[word_index].bitwiseAND(mask) == mask


def _is_file_scan(rows: DataFrame) -> bool:
    """Check whether each row comes from a single file that Spark can identify from file metadata."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "Generate"):
        node = node.child()
    return node.nodeName() == "LogicalRelation" and not node.metadataOutput().isEmpty()


def _file_batches_with_filters(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, Column]]:
    """Batch files by path hash range and yield each batch with its Bloom filter. Only keys are shuffled.

    A single file with more matching keys than a filter can hold is passed through unfiltered.
    """
    file_col = unique_column_name(rows, "_file")
    file_hash = F.xxhash64(rows.metadataColumn("_metadata")["file_path"])
    matched = lookup(
        rows.select(*map(quoted, keys), file_hash.alias(file_col)),
        table,
        keys,
        "left_semi",
    ).distinct()
    keys_by_file = pin(
        matched.repartitionByRange(file_col).sortWithinPartitions(file_col)
    )
    file_key_counts = collect_bounded(
        keys_by_file.groupBy(file_col).agg(F.count("*")),
        "files",
        len(rows.inputFiles()),
    )
    batch_starts, batch_key_counts = [-(1 << 63)], [0]
    for start, key_count in sorted(file_key_counts):
        if batch_key_counts[-1] and batch_key_counts[-1] + key_count > MAX_FILTER_KEYS:
            batch_starts.append(start)
            batch_key_counts.append(0)
        batch_key_counts[-1] += key_count
    for start, end, key_count in zip(
        batch_starts, [*batch_starts[1:], 1 << 63], batch_key_counts, strict=True
    ):
        batch_keys = keys_by_file.filter(F.col(file_col).between(start, end - 1))
        might_match = (
            _build_bloom_filter(batch_keys, keys, key_count)
            if key_count <= MAX_FILTER_KEYS
            else F.lit(True)
        )
        yield rows.filter(file_hash.between(start, end - 1)), might_match
    release(keys_by_file)
