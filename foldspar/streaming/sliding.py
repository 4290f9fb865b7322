"""Sliding event-time window aggregations, each written once when the watermark closes the window.

Open windows are held in Spark's state store and evicted when emitted. The Parquet sink commits files with each
micro-batch, so a restarted query neither loses nor duplicates windows. Rows are partially aggregated before the
shuffle, so hot keys do not cause skew.
"""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampNTZType

from foldspar.functions.numeric import all_known
from foldspar.operators.joins import lookup
from foldspar.sources.workspace import Workspace
from foldspar.streaming.statistics import maintain_aggregates

# When enabled (the default), a window accepts late rows for one micro-batch after the watermark passes its end.
_ALLOW_MULTIPLE_STATEFUL_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
_QUERY_START_LOCK = threading.Lock()


def _to_timestamp(df: DataFrame, time_col: str) -> Column:
    """Return a time column as a timestamp, treating ``TIMESTAMP_NTZ`` as UTC regardless of the session time zone."""
    if not isinstance(df.schema[time_col].dataType, TimestampNTZType):
        return F.col(time_col)
    return F.timestamp_micros(
        F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(time_col)
        )
    )


def _start_with_strict_watermark(
    writer: DataStreamWriter, workspace: Workspace
) -> StreamingQuery:
    """Start a query with ``allowMultiple`` disabled.

    The query copies the session configuration on startup, so the original value can be restored immediately.
    """
    conf = workspace.spark.conf
    with _QUERY_START_LOCK:
        original_value = conf.get(_ALLOW_MULTIPLE_STATEFUL_KEY)
        conf.set(_ALLOW_MULTIPLE_STATEFUL_KEY, "false")
        try:
            return writer.start()
        finally:
            conf.set(_ALLOW_MULTIPLE_STATEFUL_KEY, original_value)


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open ``[start, end)`` windows of duration ``length``, starting every ``slide`` from midnight UTC.

    The watermark is the maximum ``time`` in completed batches minus ``delay``, and closes windows that end at or
    before it. A late row still counts in any of its windows that remain open. Rows with a null time or key are
    ignored, and rows are not deduplicated. Durations are interval strings such as ``6 hours``.
    """

    keys: Sequence[str]
    time: str
    length: str
    slide: str
    delay: str

    def catch_up(
        self, stream: DataFrame, measures: Mapping[str, Column], workspace: Workspace
    ) -> DataFrame:
        """Process all available data and return every window closed so far.

        The result has one row per key and ``window_start``, with row count ``n`` and the aggregates in ``measures``.
        Also writes ``late_rows`` to the workspace, with the ``received``, ``counted`` and dropped (``late``) row
        counts for each closed ``window_start``.
        """
        events = stream.filter(all_known(self.time, *self.keys)).withColumn(
            self.time, _to_timestamp(stream, self.time)
        )
        window = F.window(self.time, self.length, self.slide)
        start = F.col("window.start").alias("window_start")
        grouped = events.withWatermark(self.time, self.delay).groupBy(
            *self.keys, window
        )
        windows = grouped.agg(
            F.count("*").alias("n"),
            *[expr.alias(name) for name, expr in measures.items()]
        )
        windows = windows.select(*self.keys, start, "n", *measures)
        folder = workspace.root / "closed_windows"
        writer = (
            windows.writeStream.format("parquet")
            .outputMode("append")
            .trigger(availableNow=True)
        )
        writer = writer.options(
            path=folder.path, checkpointLocation=(workspace.root / "open_windows").path
        )
        _start_with_strict_watermark(writer, workspace).awaitTermination()

        closed_df = folder.read_table(windows.schema)
        workspace.write(
            "late_rows",
            _find_late_rows(events.select(window).select(start), closed_df, workspace),
        )
        return closed_df


def _find_late_rows(
    window_starts: DataFrame, closed_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count late rows dropped per closed window. Spark's own metric counts dropped partial aggregates, not rows."""
    arrivals = maintain_aggregates(
        window_starts,
        ["window_start"],
        {"received": (F.lit(1).cast("bigint"), F.sum)},
        workspace,
        "arrivals",
    )
    counts = closed_df.groupBy("window_start").agg(F.sum("n").alias("counted"))
    joined_df = lookup(
        arrivals.join(counts, "window_start", "left"),
        closed_df.agg(F.max("window_start").alias("_last")),
        [],
    )
    finalized_df = joined_df.filter("window_start <= _last").fillna({"counted": 0})
    return finalized_df.selectExpr(
        "window_start", "received", "counted", "received - counted AS late"
    )
