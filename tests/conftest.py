import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import DataFrame, SparkSession

from foldspar.operators.materialize import create_small_dataframe
from foldspar.session import build_session
from foldspar.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings

hypothesis.settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and one list per column, adding a zero-based ``id``."""

    def create_df(schema: str, *columns: Sequence) -> DataFrame:
        return create_small_dataframe(
            spark,
            list(zip(range(len(columns[0])), *columns, strict=True)),
            f"id bigint, {schema}",
        )

    return create_df
