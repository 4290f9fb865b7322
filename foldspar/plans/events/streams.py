"""Streaming sliding-window aggregates per user over a directory of event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.plans import job
from foldspar.sources.workspace import Workspace
from foldspar.streaming.sliding import SlidingWindows
from foldspar.streaming.upsert import FILES_PER_BATCH, read_parquet_stream

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, value double"


@job
def follow_user_windows(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    delay: str = "1 hour",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each user's sliding-window mean once the window closes, and save the count of late rows dropped."""
    stream = read_parquet_stream(spark, inbox, EVENT_SCHEMA, files_per_batch)
    windows = SlidingWindows(["user_id"], "ts", length, slide, delay)
    return windows.catch_up(
        stream, {"mean_value": F.avg("value")}, Workspace(spark, out_dir)
    )
