"""Materialization of intermediate results, and size checks for broadcasting and collecting."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from foldspar.functions.numeric import quoted
from foldspar.sources.folders import ManagedFolder, get_checkpoint_folder

# Limit for collecting metadata that does not grow with the row count, such as classes, folds and models.
MAX_COLLECTED_ROWS = 10_000

_SMALL_INPUT_BYTES = 32 << 20
_MIN_BYTES_PER_TASK = 48 << 10

_PINNED: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_TEMPORARY: ContextVar[list[DataFrame]] = ContextVar("temporary_pins")


def pin(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared checkpoint folder and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()`` it also
    allows column pruning in later plans. The table is kept until it is released or the application ends.
    """
    folder = ManagedFolder(get_checkpoint_folder(rows.sparkSession), "pinned")
    pinned = folder.write_table(rows, partition_by, **options)
    folder.remove_on_exit()
    _PINNED[pinned] = folder
    _TEMPORARY.get([]).append(pinned)
    return pinned


def release(*tables: DataFrame | None) -> None:
    """Delete the files behind :func:`pin` results, which must not be read again. Other tables are ignored."""
    for table in tables:
        if table is not None and table in _PINNED:
            _PINNED.pop(table).remove()


@contextmanager
def temporary_pins() -> Iterator[None]:
    """On exit, release every table this thread pinned inside the block, e.g. after a streaming micro-batch."""
    token = _TEMPORARY.set([])
    try:
        yield
    finally:
        release(*_TEMPORARY.get())
        _TEMPORARY.reset(token)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes. It does not account for rows added by ``explode``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _decoded_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _decoded_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _decoded_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 16L, (n, item) -> n + {_decoded_size_sql('item', data_type.elementType)}), 8)"
    return (
        f"8 + coalesce(octet_length({expr}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative where broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table, once decoded, is within ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes can only rule a table out: long values that repeat compress to almost nothing. A table
    with small files is therefore read and measured.
    """
    limit = broadcast_limit(table.sparkSession)
    if estimated_bytes(table) > limit:
        return False
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _decoded_size_sql(quoted(field.name), field.dataType)
                for field in table.schema
            ),
        ]
    )
    return (
        table.coalesce(1).selectExpr(f"sum({row_size_sql})").collect()[0][0] or 0
    ) <= limit


def is_file_scan(table: DataFrame) -> bool:
    """Return whether a table is only a projection over a file scan, so pinning would not improve its size estimate."""
    node = table._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return node.children().isEmpty()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Spark would read it in one task."""
    size_bytes = estimated_bytes(rows)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _SMALL_INPUT_BYTES
        else rows
    )


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect rows to the driver, raising rather than truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def distinct_values(rows: DataFrame, col_name: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a class label."""
    collected = collect_bounded(
        rows.select(col_name).dropna().distinct(), f"values of {col_name}"
    )
    return sorted(row[0] for row in collected)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records. Passing them as Arrow avoids a Python job to read them."""
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
