"""Helpers for comparing Spark results against DuckDB queries and pandas."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldspar.plans import stores_outputs
from foldspar.sources.workspace import Workspace

# Force small inputs through the large-data code paths: many partitions, no broadcasts and several batches per task.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, losses: int, interval: float
) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output, forcing stages to be recomputed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(losses):
            if not stop_event.wait(interval):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def read_frame(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_latest_predictions(data_dir: str, task: str) -> pd.DataFrame:
    """Return predictions from each model's latest run, with one column per model, indexed by row id."""
    predictions = read_frame(data_dir, "stored_predictions").query("task == @task")
    latest = predictions[
        predictions.run_no == predictions.groupby("model_name").run_no.transform("max")
    ]
    return (
        latest.groupby(["row_id", "model_name"])
        .prediction.first()
        .unstack()
        .rename_axis("id")
    )


def _index_by_keys(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    return (
        pdf.set_index(list(keys), verify_integrity=True).sort_index() if keys else pdf
    )


def to_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by the given keys, which must be unique."""
    return _index_by_keys(df.toArrow().to_pandas(), keys)


def collect_column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_same_values(df: DataFrame, **expected: Sequence[float]) -> None:
    """Assert that each named column, ordered by ``id``, is close to its expected values, treating null as NaN."""
    actual = to_pandas(df, "id")
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name].astype(float),
            np.asarray(values, float),
            1e-9,
            1e-9,
            err_msg=name,
        )


def get_sql_path(job: Callable) -> Path:
    """Return the path of the job's .sql file, located next to its module."""
    return Path(job.__code__.co_filename).with_name(f"{job.__name__}.sql")


def run_reference_sql(
    job: Callable, data_dir: str, name: str | None = None
) -> pa.Table:
    """Run the job's reference query in DuckDB, or the sibling .sql file called ``name`` if given."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(
            conn.sql(
                get_sql_path(job)
                .with_stem(name or job.__name__)
                .read_text(encoding="utf-8")
            )
        )


def _close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(expected)
    assert actual.num_rows == expected.num_rows
    sortable = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    order = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    for row, expected_row in zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    ):
        assert _close(
            list(row.values()), list(expected_row.values())
        ), f"{row} should be {expected_row}"


class JobResults:
    """Runs jobs concurrently, which suits small tables. A job's exception is raised when its result is accessed."""

    def __init__(self, spark: SparkSession, jobs: Iterable[Callable], data_dir: str):
        self.data_dir = data_dir
        self.outputs = Workspace(spark)

        def run_job(job: Callable) -> pa.Table:
            options = (
                {"out_dir": self.workspace(job).root.path}
                if stores_outputs(job)
                else {}
            )
            return job(spark, data_dir, **options).toArrow()

        with ThreadPoolExecutor(6) as pool:
            self._futures = {job: pool.submit(run_job, job) for job in jobs}

    def table(self, job: Callable) -> pa.Table:
        return self._futures[job].result()

    def frame(self, job: Callable, *keys: str) -> pd.DataFrame:
        return _index_by_keys(self.table(job).to_pandas(), keys)

    def inputs(self, table_name: str) -> pd.DataFrame:
        return _index_by_keys(read_frame(self.data_dir, table_name), ["id"])

    def workspace(self, job: Callable) -> Workspace:
        return self.outputs / job.__name__

    def stored(self, job: Callable, name: str, *keys: str) -> pd.DataFrame:
        return to_pandas(self.workspace(job).read(name), *keys)

    def csv(self, job: Callable, name: str = "submission") -> pd.DataFrame:
        folder = self.workspace(job).require(name).folder
        return to_pandas(
            folder.spark.read.csv(folder.path, header=True, inferSchema=True)
        )
