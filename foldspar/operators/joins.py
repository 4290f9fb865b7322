"""Lookup joins that handle large lookup tables and heavily skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from foldspar.functions.numeric import quoted
from foldspar.operators.materialize import fits_broadcast, is_file_scan, pin
from foldspar.session import map_concurrently, get_shuffle_partitions

# Sampling finds the keys worth salting. It only affects partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 8
_MAX_SALTED_KEYS = 1000

KeyedTable = tuple[DataFrame, Sequence[str]]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that no column of ``df`` equals or starts with."""
    while any(name.lower().startswith(candidate) for name in df.columns):
        candidate = f"_{candidate}"
    return candidate


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to ``table`` on ``keys`` using null-safe equality.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, with hot keys
    salted across all tasks. Without keys the table must have at most one row, which is attached to every
    row. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys evaluates
    ``df`` an extra time, so disable ``skewed`` when every key is known to have few rows.
    """
    return lookup_all(df, [(table, keys)], how, skewed=skewed)


def lookup_all(
    df: DataFrame,
    tables: Iterable[KeyedTable],
    how: str = "left",
    parts_of: DataFrame | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Apply :func:`lookup` to several tables, whose join keys must all be columns of ``df``.

    If they are all subsets of one stored table, ``parts_of``, that can be broadcast, per-table size checks are skipped.
    """
    all_broadcastable = parts_of is not None and fits_broadcast(parts_of)

    def check_broadcastable(entry: KeyedTable) -> tuple[KeyedTable, bool]:
        table, keys = entry
        if all_broadcastable or not keys:
            return entry, True
        table = table if is_file_scan(table) else pin(table)
        return (table, keys), fits_broadcast(table)

    def count_string_keys(entry: KeyedTable) -> int:
        table, keys = entry
        return sum(dtype == "string" for name, dtype in table.dtypes if name in keys)

    size_checks = map_concurrently(df.sparkSession, check_broadcastable, tables)
    broadcast_tables = [entry for entry, fits in size_checks if fits]
    shuffle_tables = sorted(
        (entry for entry, fits in size_checks if not fits),
        key=count_string_keys,
        reverse=True,
    )

    # Run shuffle joins first to avoid shuffling the columns added by broadcast joins. Start with string keys,
    # so that a long key the result does not need can be pruned after one shuffle.
    joined = df
    hashes = (
        hot_key_hashes(df, [keys for _, keys in shuffle_tables])
        if skewed
        else [[] for _ in shuffle_tables]
    )
    for (table, keys), hot_hashes in zip(shuffle_tables, hashes, strict=True):
        joined = _broadcast_or_salted_join(joined, table, keys, hot_hashes, how)
    for table, keys in broadcast_tables:
        joined = (
            _broadcast_or_salted_join(joined, table, keys, None, how)
            if keys
            else _attach_single_row(joined, table)
        )
    return joined


def lookup_with_key_counts(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup`, for an aggregate of ``df`` with each key's row count in ``count_col``.

    Hot keys are read from that column, so ``df`` is evaluated only once. The column is excluded from the join.
    Any key missing from the table must be rare.
    """
    table = table if is_file_scan(table) else pin(table)
    hot_hashes = None
    if not fits_broadcast(table):
        skew_threshold = (table.agg(F.sum(count_col)).first()[0] or 0) / (
            2 * get_shuffle_partitions(df.sparkSession)
        )
        hot_keys = table.filter(
            F.col(count_col) > max(skew_threshold, _MIN_SAMPLED_ROWS / _SAMPLE_FRACTION)
        )
        hashes = hot_keys.select(F.xxhash64(*map(quoted, keys)), count_col).orderBy(
            F.desc(count_col)
        )
        hot_hashes = [row[0] for row in hashes.take(_MAX_SALTED_KEYS)]
    return _broadcast_or_salted_join(df, table.drop(count_col), keys, hot_hashes, how)


def hot_key_hashes(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[list[int]]:
    """Return the hashes of the hot keys in each key set, estimated from a single shared sample.

    A key is hot if it has more than half the rows of an average shuffle partition.
    """
    if not key_sets:
        return []
    threshold_divisor = 2 * get_shuffle_partitions(df.sparkSession)
    # The trailing constant is a key shared by all rows, so its count is the sample size.
    hashes = F.array(*[F.xxhash64(*map(quoted, keys)) for keys in key_sets], F.lit(0))
    sample = df.sample(_SAMPLE_FRACTION, seed=0).select(
        F.posexplode(hashes).alias("key_set", "hash")
    )
    counts = (
        sample.groupBy("key_set", "hash")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= _MIN_SAMPLED_ROWS)
    )
    top_keys = counts.orderBy(F.desc("n")).take(
        len(key_sets) * min(threshold_divisor, _MAX_SALTED_KEYS) + 1
    )
    hot_keys = [row for row in top_keys if row.n * threshold_divisor > top_keys[0].n]
    return [
        [row.hash for row in hot_keys if row.key_set == i] for i in range(len(key_sets))
    ]


def with_group_stats(
    df: DataFrame, by: Sequence[str], stats: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would move each group into one task; this aggregates before the shuffle and joins back.
    """
    return lookup(
        df, df.groupBy(*by).agg(*[stat.alias(name) for name, stat in stats.items()]), by
    )


def merge_columns(
    overrides: DataFrame, df: DataFrame, keys: Sequence[str], skewed: bool = True
) -> DataFrame:
    """Left join ``df`` to ``overrides``, taking shared non-key columns from ``overrides``."""
    override_cols = [name for name in overrides.columns if name not in keys]
    return lookup(df.drop(*override_cols), overrides, keys, skewed=skewed)


def join_and_coalesce(
    tables: Sequence[DataFrame], keys: Sequence[str] | None = None, how: str = "full"
) -> DataFrame:
    """Join tables that have one row per key, by default on the columns common to all of them.

    Shared non-key columns are coalesced to the first non-null value, in table order.
    """
    keys = list(
        keys
        or (
            name
            for name in tables[0].columns
            if all(name in table.columns for table in tables)
        )
    )
    if not keys:
        raise ValueError("the tables have no column in common")

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        shared_cols = [
            name for name in right.columns if name in left.columns and name not in keys
        ]
        aliases = {
            name: unique_column_name(left, f"_twin{i}")
            for i, name in enumerate(shared_cols)
        }
        joined = left.join(right.withColumnsRenamed(aliases), keys, how)
        return joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        ).drop(*aliases.values())

    return reduce(join_pair, tables)


def _attach_single_row(df: DataFrame, table: DataFrame) -> DataFrame:
    return (
        df.withColumn("_only", table.select(F.struct("*")).scalar())
        .select("*", "_only.*")
        .drop("_only")
    )


def _broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_hashes: list[int] | None,
    how: str,
) -> DataFrame:
    """Broadcast join if ``hot_hashes`` is None; otherwise sort-merge join, replicating the table's hot rows per salt."""
    prefix = unique_column_name(df, "_key")
    salt_col = unique_column_name(df, "_salt")
    aliases = {key: f"{prefix}_{i}" for i, key in enumerate(keys)}
    table = table.withColumnsRenamed(aliases)
    if hot_hashes:
        num_salts, aliases[salt_col] = (
            get_shuffle_partitions(df.sparkSession),
            f"{prefix}_salt",
        )
        table_hash = F.xxhash64(
            *[F.col(aliases[key]).try_cast(df.schema[key].dataType) for key in keys]
        )
        max_salt = F.when(table_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
        table = table.withColumn(
            aliases[salt_col], F.explode(F.sequence(F.lit(0), max_salt))
        )
        # Salt by source partition ID, which is stable across task retries; a random salt would not be.
        is_hot = F.xxhash64(*map(quoted, keys)).isin(hot_hashes)
        df = df.withColumn(
            salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        )
    # Without a hint, Spark would rely on file sizes and might still broadcast a large table.
    table = table.hint("broadcast" if hot_hashes is None else "merge")
    # Null-safe equality doubles the sort keys, and Spark only uses radix sort for a single sort key.
    is_single_sort_key = hot_hashes == [] and len(keys) == 1
    equality_op = (
        "="
        if is_single_sort_key
        and StructField(keys[0], LongType(), nullable=False) in df.schema.fields
        else "<=>"
    )
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
        )
    )
    return df.join(table, join_condition, how).drop(salt_col, *aliases.values())
