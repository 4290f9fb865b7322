"""Access directories on the cluster's shared file system through the Hadoop FileSystem API."""

import json
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A path accessible to the driver and all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def write_json(self, name: str, value: object) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target_file = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if target_file.exists() or not self._file_system.rename(
            temp_file._hadoop_path, target_file._hadoop_path
        ):
            raise FileExistsError(target_file.path)

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back. The directory must not already exist."""
        rows.write.options(**options).parquet(
            self.path, partitionBy=list(partition_by) or None
        )
        return self.read_table(rows.schema)

    def read_table(self, schema: StructType) -> DataFrame:
        """Read Parquet with an explicit schema, which also works for empty partitioned tables."""
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if df.columns == schema.names else df.select(schema.names)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder. On a cluster that
    folder would be a different one on every machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldspar-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


class ManagedFolder(Folder):
    """A uniquely named directory owned by the current run. The library only deletes directories of this type."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or a child path written by this run."""
        self._file_system.delete((self / child if child else self)._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._hadoop_path)
