"""Window calculations over groups of any size.

A Spark window sends each group to one task, which fails when the group is the whole table or a hot
key. This module range-partitions rows into buckets of roughly equal size. Windows are evaluated per
bucket, and the results are adjusted across buckets using one summary row per group and bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.session import get_shuffle_partitions

# Groups of up to this many rows are small enough to process in a single task.
MAX_UNSPLIT_ROWS = 100_000

# Target task size for unsplit groups, since each window buffers all of a task's rows in a separate sort.
_ROWS_PER_TASK = 250_000

# Lower bounds on the block size for sliding windows: a row count, and a multiple of the window span.
_MIN_BLOCK_ROWS = 4096
_BLOCK_TO_REACH = 16

# monotonically_increasing_id() stores the row counter in this many low bits, and the partition ID above them.
_COUNTER_BITS = 33

_BUCKET = "_slab"

# Constant grouping key for ungrouped data. It is only used for bucket summaries.
_ALL = "_all"


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate that can be computed per bucket and merged across buckets.

    ``accumulate`` is the window aggregate and ``reach`` selects its frame: ``before``, ``after`` or ``all``, which
    include the current row, or ``earlier`` for preceding rows only. ``summarise`` reduces a bucket to one value, given
    the sort key, and ``resume`` merges a row's result within its bucket with the result from the other buckets.
    """

    value: ColumnOrName
    accumulate: Callable[[ColumnOrName], Column]
    summarise: Callable[[ColumnOrName, Column], Column]
    resume: Callable[[Column, Column], Column]
    reach: str


def _bucket_sum(value: ColumnOrName, _order: Column) -> Column:
    return F.sum(value)


def _last_non_null(value: ColumnOrName) -> Column:
    return F.last(value, ignorenulls=True)


def _make_non_null_selector(
    agg_fn: Callable[[ColumnOrName, Column], Column],
) -> Callable[[ColumnOrName, Column], Column]:
    return lambda value, sort_key: agg_fn(value, F.when(F.isnotnull(value), sort_key))


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the running sum, including the current row."""
    return Scan(
        value,
        F.sum,
        _bucket_sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
        "before",
    )


def exclusive_running_sum(value: ColumnOrName) -> Scan:
    """Return a scan that sums only preceding rows, never adding the current value. The first row gets null."""
    return replace(running_sum(value), reach="earlier")


def group_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the sum over each row's entire group."""
    return Scan(
        value, F.sum, _bucket_sum, lambda local, total: F.coalesce(total, local), "all"
    )


def last_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value at or before each row (forward fill)."""
    return Scan(
        value, _last_non_null, _make_non_null_selector(F.max_by), F.coalesce, "before"
    )


def next_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the first non-null value at or after each row (backward fill)."""
    return Scan(
        value, _last_non_null, _make_non_null_selector(F.min_by), F.coalesce, "after"
    )


def _window_frames(
    by: Sequence[str], order_by: Sequence[str], frame_end: int
) -> dict[str, WindowSpec]:
    """Build window specs keyed by ``Scan.reach``. Lookahead reverses the sort, as shrinking frames are quadratic."""
    window = Window.partitionBy(*by)
    ascending = window.orderBy(*order_by)
    descending = window.orderBy(*map(F.desc, order_by))
    return {
        "before": ascending.rowsBetween(Window.unboundedPreceding, frame_end),
        "earlier": ascending.rowsBetween(Window.unboundedPreceding, -1),
        "after": descending.rowsBetween(Window.unboundedPreceding, frame_end),
        "all": ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }


@dataclass(frozen=True)
class Ordering:
    """A sort on the ``order`` columns, ascending with nulls first, within each ``by`` group.

    The sort key should be unique within a group. With ``split`` disabled, each group is processed in a single task;
    use :meth:`sized_for` to disable it only when safe. Sort expressions are re-evaluated for each sort, so they are
    neither shuffled nor stored.
    """

    order: Sequence[ColumnOrName]
    by: Sequence[str] = ()
    split: bool = True
    expected_rows: int = 0

    def sized_for(self, rows: DataFrame, length: Column | None = None) -> "Ordering":
        """Return a copy that splits only if ``rows`` is ungrouped or has a group too large for one task.

        ``length`` is an optional aggregate giving an upper bound on group size, for when that is cheaper than a count.
        The sum of the sizes becomes ``expected_rows``, which determines the number of tasks for unsplit groups.
        """
        sizes_df = rows.groupBy(*self.by).agg(
            (F.count("*") if length is None else length).alias("_n")
        )
        max_size, total_rows = sizes_df.agg(F.max("_n"), F.sum("_n")).first()
        return replace(
            self,
            split=not self.by or (max_size or 0) > MAX_UNSPLIT_ROWS,
            expected_rows=total_rows or 0,
        )

    def for_each(self, name: str, num_copies: int) -> "Ordering":
        """Return an ordering for rows replicated ``num_copies`` times, where column ``name`` identifies the copy."""
        return replace(
            self, by=[*self.by, name], expected_rows=num_copies * self.expected_rows
        )

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a one-based row number within each group, as a bigint."""
        if not self.split:
            return self._dealt(rows).withColumn(
                name, F.row_number().over(self._window()).cast("bigint")
            )
        sort_keys = [*self.by, *self.order]
        sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        bucketed_df = pin(
            sorted_df.withColumns(
                {name: F.monotonically_increasing_id(), _ALL: F.lit(0)}
            )
        )
        bucketed_df = bucketed_df.withColumn(_BUCKET, F.shiftright(name, _COUNTER_BITS))
        if len(bucketed_df.inputFiles()) == 1:
            return (
                Ordering(self.order, [_BUCKET, *self.by], split=False)
                .number(bucketed_df, name)
                .drop(_BUCKET, _ALL)
            )
        by = self.by or [_ALL]
        summary_df = bucketed_df.groupBy(*by, _BUCKET).agg(
            F.min(name).alias("_first"), F.count("*").alias("_n")
        )
        preceding_count = F.sum("_n").over(
            _window_frames(by, [_BUCKET], Window.currentRow)["before"]
        ) - F.col("_n")
        offsets_df = summary_df.select(
            *self.by, _BUCKET, (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
        joined_df = lookup(bucketed_df, offsets_df, [*self.by, _BUCKET])
        return joined_df.withColumn(name, F.col(name) + F.col("_shift")).drop(
            _BUCKET, "_shift", _ALL
        )

    def scan(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Add or replace columns with running sums, group sums, or forward- or backward-filled values."""
        if not self.split:
            return self._dealt(rows).withColumns(self._windowed(self.by, scans))

        # Range boundaries are sampled, so materialize the buckets before reading them twice.
        partitioned_df = rows.repartitionByRange(*self.by, *self.order)
        bucketed_df = pin(
            partitioned_df.withColumns(
                {_BUCKET: F.spark_partition_id(), _ALL: F.lit(0)}
            )
        )
        results = self._windowed([_BUCKET, *self.by], scans)
        num_buckets = len(bucketed_df.inputFiles())
        if num_buckets > 1:
            bucketed_df = lookup(
                bucketed_df.repartitionById(num_buckets, _BUCKET),
                self._carries(bucketed_df, scans),
                [*self.by, _BUCKET],
            )
            results = {
                name: scans[name].resume(local, F.col("_carry")[name])
                for name, local in results.items()
            }
        return bucketed_df.withColumns(results).drop(_BUCKET, "_carry", _ALL)

    def slide(
        self,
        rows: DataFrame,
        window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply window functions that look at most ``before`` rows back and ``after`` rows ahead.

        ``window_fn`` takes a DataFrame and an ordered window spec, and adds its columns. Large groups are split
        into blocks, each padded with the rows its windows need from adjacent blocks.
        """
        if not self.split:
            return window_fn(self._dealt(rows), self._window())
        block_size = max(_MIN_BLOCK_ROWS, _BLOCK_TO_REACH * (before + after))
        block_ids = F.expr(
            f"sequence((_position - {after}) DIV {block_size}, (_position + {before}) DIV {block_size})"
        )
        padded_df = self.number(rows, "_position").withColumn(
            "_block", F.explode(block_ids)
        )
        result_df = window_fn(
            padded_df, Window.partitionBy(*self.by, "_block").orderBy(*self.order)
        )
        return result_df.filter(f"_block = _position DIV {block_size}").drop(
            "_position", "_block"
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition by group if the default shuffle has too few partitions. Spark skips a redundant repartition."""
        num_tasks = self.expected_rows // _ROWS_PER_TASK
        return (
            rows.repartition(num_tasks, *self.by)
            if num_tasks > get_shuffle_partitions(rows.sparkSession)
            else rows
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order)

    def _windowed(
        self, by: Sequence[str], scans: Mapping[str, Scan]
    ) -> dict[str, Column]:
        frames = _window_frames(by, self.order, Window.currentRow)
        return {
            name: scan.accumulate(scan.value).over(frames[scan.reach])
            for name, scan in scans.items()
        }

    def _carries(self, bucketed_df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute carry-over values for groups that span multiple buckets, giving at most two rows per bucket."""
        by = self.by or [_ALL]
        sort_key = F.struct(*self.order)
        summary = F.struct(
            *[s.summarise(s.value, sort_key).alias(name) for name, s in scans.items()]
        )
        summary_df = bucketed_df.groupBy(*by, _BUCKET).agg(summary.alias("_piece"))
        frames = _window_frames(by, [_BUCKET], -1)
        carry = [
            s.accumulate(F.col("_piece")[name]).over(frames[s.reach]).alias(name)
            for name, s in scans.items()
        ]
        num_buckets = F.count("*").over(frames["all"])
        carry_df = summary_df.select(
            *self.by,
            _BUCKET,
            F.struct(*carry).alias("_carry"),
            num_buckets.alias("_slabs"),
        )
        return carry_df.filter("_slabs > 1").drop("_slabs")
