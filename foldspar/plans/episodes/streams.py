"""Streaming jobs over a directory of episode files. Each call processes the available files and returns."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.plans import job
from foldspar.plans.episodes import CATEGORIES, NUMERIC, SMOOTHING, TARGET
from foldspar.sources.tables import filter_by_source
from foldspar.sources.workspace import Workspace
from foldspar.streaming.statistics import maintain_encoder, maintain_profile
from foldspar.streaming.upsert import FILES_PER_BATCH, read_parquet_stream

EPISODE_SCHEMA = ", ".join(
    [
        "id bigint",
        *(f"{name} string" for name in ["src", *CATEGORIES]),
        *(f"{name} double" for name in [*NUMERIC, TARGET]),
    ]
)


@job
def follow_profile(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain per-source counts, ranges and means of the numeric columns to monitor data drift."""
    stream = read_parquet_stream(spark, inbox, EPISODE_SCHEMA, files_per_batch)
    return maintain_profile(
        stream, [*NUMERIC, TARGET], ["src"], Workspace(spark, out_dir)
    )


@job
def follow_podcast_encoder(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each podcast's row count and smoothed mean listening time from labelled rows."""
    stream = filter_by_source(
        read_parquet_stream(spark, inbox, EPISODE_SCHEMA, files_per_batch),
        "train",
        "org",
    )
    encoder = maintain_encoder(
        stream, ["podcast_name"], TARGET, SMOOTHING, Workspace(spark, out_dir)
    )
    return encoder.filter("podcast_name IS NOT NULL")
