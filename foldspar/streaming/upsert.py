"""File stream source and sink: read incoming Parquet files and upsert micro-batches into a keyed Parquet table."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldspar.operators.joins import lookup
from foldspar.operators.materialize import collect_bounded, pin, release, temporary_pins
from foldspar.session import get_shuffle_partitions
from foldspar.sources.workspace import Workspace

# Compact a bucket before it exceeds this many parts to keep reads cheap.
MAX_PARTS = 16

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _needs_compaction(bucket: str, parts: Sequence[str]) -> bool:
    """Check a bucket's part limit. Limits are staggered so hot buckets are not all compacted in the same batch."""
    return len(parts) >= MAX_PARTS - int(bucket) % max(MAX_PARTS // 2, 1)


class UpsertTable:
    """Merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    Keys are hashed into ``buckets``, which defaults to the shuffle partition count at the time of the first batch. Each
    version's manifest maps every bucket to the versions that contain a part of it. Reading by key scans only the
    matching buckets. A bucket with too many parts is compacted independently by the next batch that updates it.

    A batch is committed together with its id when its version completes. A batch that Spark replays after a
    restart is therefore either skipped or reprocessed from scratch, never applied twice.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int | None = None,
    ):
        self.workspace = workspace
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.buckets = (
            self._manifest().get("buckets")
            or buckets
            or get_shuffle_partitions(workspace.spark)
        )

    def has_batch(self, batch_id: int) -> bool:
        return self._manifest()["batch_id"] >= batch_id

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. ``updates_df`` must contain at most one row per key."""
        if self.has_batch(batch_id):
            return
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        output_df = batch_df = pin(
            updates_df.select(
                *typed_cols, F.lit(batch_id).cast("bigint").alias("_batch")
            )
        )
        parts, updated_buckets = self._manifest()["parts"], self._buckets_of(batch_df)
        if to_compact := [
            bucket
            for bucket in updated_buckets
            if _needs_compaction(bucket, parts.get(bucket, []))
        ]:
            output_df = self._newest(batch_df.union(self._history(to_compact)))
            parts |= dict.fromkeys(to_compact, [])
        with self.workspace.new_version(self.name) as version:
            version.write_table(
                output_df.withColumn("_bucket", self._bucket()).hint(
                    "rebalance", "_bucket"
                ),
                ["_bucket"],
            )
            parts |= {
                bucket: [*parts.get(bucket, []), version.folder.name]
                for bucket in updated_buckets
            }
            version.facts.update(batch_id=batch_id, buckets=self.buckets, parts=parts)
        release(batch_df)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the given keys."""
        if keys is None:
            return self._newest(self._history(self._manifest()["parts"])).drop("_batch")
        history_df = lookup(
            self._history(self._buckets_of(keys)),
            keys,
            self.keys,
            "left_semi",
            skewed=False,
        )
        return self._newest(history_df).drop("_batch")

    def _manifest(self) -> dict:
        latest = self.workspace.latest(self.name)
        return latest.facts if latest else {"batch_id": -1, "parts": {}}

    def _bucket(self) -> Column:
        # Cast keys to the table schema because equal numbers of different types hash differently.
        typed_keys = [
            F.col(name).cast(self.schema[name].dataType) for name in self.keys
        ]
        return F.pmod(F.xxhash64(*typed_keys), F.lit(self.buckets))

    def _buckets_of(self, rows: DataFrame) -> list[str]:
        return [
            str(row[0])
            for row in collect_bounded(
                rows.select(self._bucket()).distinct(), "buckets", self.buckets
            )
        ]

    def _history(self, buckets: Iterable[str]) -> DataFrame:
        root = self.workspace.root / self.name
        parts = self._manifest()["parts"]
        paths = [
            (root / part / f"_bucket={bucket}").path
            for bucket in buckets
            for part in parts.get(bucket, [])
        ]
        schema = StructType(self.schema.fields.copy()).add("_batch", "long")
        return self.workspace.spark.read.schema(schema).parquet(*paths)

    def _newest(self, history: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return history.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def catch_up(
    stream: DataFrame,
    table: UpsertTable,
    compute_updates: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the result of ``compute_updates`` for each micro-batch since the table's last checkpoint, then stop."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            with temporary_pins():
                table.upsert(compute_updates(batch_df), batch_id)

    checkpoint_dir = table.workspace.root / table.name / "progress"
    writer = stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
