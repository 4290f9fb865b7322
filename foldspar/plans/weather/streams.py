"""Streaming window aggregates over a directory of weather station files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.plans import job
from foldspar.sources.workspace import Workspace
from foldspar.streaming.upsert import FILES_PER_BATCH, read_parquet_stream
from foldspar.streaming.windows import maintain_day_windows

FEED_SCHEMA = """
    station_id bigint, day_no int, temperature double, humidity double, cloud double, rainfall int,
    received_at timestamp_ntz"""

WINDOW_DAYS = 24
MEANS = {
    "mean_temperature": "temperature",
    "mean_humidity": "humidity",
    "mean_cloud": "cloud",
    "rain_rate": "rainfall",
}

# Day 0 is 2015-01-01. A reading is late if it arrives 48 hours or more after the start of its day.
IS_LATE_SQL = "datediff(date(received_at), date'2015-01-01') - day_no >= 2"


@job
def follow_station_windows(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain 24-day means per station, deduplicating readings by day and including late arrivals."""
    stream = read_parquet_stream(spark, inbox, FEED_SCHEMA, files_per_batch)
    measures = {
        "late": F.expr(IS_LATE_SQL),
        **{name: F.col(name) for name in MEANS.values()},
    }
    windows = maintain_day_windows(
        stream,
        ["station_id"],
        "day_no",
        WINDOW_DAYS,
        measures,
        Workspace(spark, out_dir),
    )
    means = [
        F.try_divide(f"{name}_sum", f"{name}_count").alias(output_col)
        for output_col, name in MEANS.items()
    ]
    return windows.select(
        "station_id",
        "window_start",
        "days",
        F.expr("bigint(late_sum) AS late_days"),
        *means,
    )
