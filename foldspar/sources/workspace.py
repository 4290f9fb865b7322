"""Named, versioned outputs for restartable jobs.

Each write attempt uses a new directory, ``<name>/v<number>``, and is committed once its marker file
exists. Nothing is overwritten, so an interrupted job leaves the last committed version readable,
and a rerun cannot duplicate rows or read partial output. Only one job may write to a
workspace at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldspar.sources.folders import Folder, get_checkpoint_folder

log = logging.getLogger(__name__)

_MARKER = "_FINISHED.json"


@dataclass
class Version:
    """A single write attempt: its directory and the metadata (``facts``) stored in its commit marker."""

    folder: Folder
    facts: dict = field(default_factory=dict)

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> DataFrame:
        self.facts["schema"] = rows.schema.jsonValue()
        return self.folder.write_table(rows, partition_by, **options)

    def read_table(self) -> DataFrame:
        return self.folder.read_table(StructType.fromJson(self.facts["schema"]))


class Workspace:
    """The output folder of a job. Without a path it is a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, str(path))
            if path
            else get_checkpoint_folder(spark) / f"output-{uuid.uuid4().hex}"
        )

    def __truediv__(self, name: str) -> "Workspace":
        return Workspace(self.spark, (self.root / name).path)

    def _attempts(self, name: str) -> list[int]:
        children = (self.root / name).children()
        return sorted(
            (int(child[1:]) for child in children if re.fullmatch(r"v\d+", child)),
            reverse=True,
        )

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of an output, newest first."""
        for version_no in self._attempts(name):
            folder = self.root / name / f"v{version_no}"
            if (folder / _MARKER).exists():
                yield Version(folder, folder.read_json(_MARKER))

    def latest(self, name: str) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(name), None)

    def require(self, name: str) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"no finished output {name!r} in {self.root.path}")
        return version

    @contextmanager
    def new_version(self, name: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it unless the block raises."""
        version = Version(
            self.root / name / f"v{max(self._attempts(name), default=0) + 1}"
        )
        yield version
        version.folder.write_json(_MARKER, version.facts)
        log.info("stored %s", version.folder.path)

    def finished(self, name: str, recipe: object = None) -> Version | None:
        """Return the latest committed version if its ``recipe`` matches, otherwise ``None``."""
        version = self.latest(name)
        return (
            version
            if version and version.facts.get("recipe") == json.loads(json.dumps(recipe))
            else None
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        recipe: object = None,
        **options: object,
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back. ``recipe`` is the JSON configuration that produced it."""
        with self.new_version(name) as version:
            version.facts["recipe"] = recipe
            return version.write_table(rows, partition_by, **options)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of the named table."""
        return self.require(name).read_table()

    def cached(
        self,
        name: str,
        build: Callable[[], DataFrame],
        recipe: object = None,
        rerun: bool = False,
        **options: object,
    ) -> DataFrame:
        """Read a table, first building and writing it if it is missing, ``recipe`` has changed or ``rerun`` is set."""
        version = None if rerun else self.finished(name, recipe)
        return (
            version.read_table()
            if version
            else self.write(name, build(), recipe=recipe, **options)
        )

    def write_csv(self, name: str, rows: DataFrame) -> str:
        """Write a DataFrame as CSV part files, each with a header, and return the output path."""
        with self.new_version(name) as version:
            rows.write.csv(version.folder.path, header=True, escape='"')
            return version.folder.path

    def write_facts(self, name: str, **metadata: object) -> None:
        """Write a small amount of JSON metadata, such as a list of selected features."""
        with self.new_version(name) as version:
            version.facts.update(metadata)

    def read_facts(self, name: str) -> dict:
        """Read the latest metadata committed under this name."""
        return self.require(name).facts
