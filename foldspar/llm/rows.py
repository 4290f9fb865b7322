"""Streaming rows through Python in bounded batches, and finding rows again after a verdict on them."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from foldspar.llm.bloom import bloom_prefilter, split_by_match
from foldspar.llm.text import column, text_or_empty
from foldspar.operators.joins import lookup, unique_column_name
from foldspar.operators.materialize import fits_broadcast, is_file_scan, pin

# So many rows of a batch become Python objects at a time, and results of about this size go back as one batch.
_MAX_BATCH_ROWS = 512
_MAX_BATCH_BYTES = 2 << 20

_MAX_REPEATS_PER_EXPLODE = 4096


def _iter_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _MAX_BATCH_ROWS):
        yield from zip(
            *[values.slice(start, _MAX_BATCH_ROWS).to_pylist() for values in columns]
        )


def _size_of(value: object) -> int:
    return (
        sum(map(_size_of, value)) if isinstance(value, list) else sys.getsizeof(value)
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += sum(map(_size_of, row))
        if size > _MAX_BATCH_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Pass each partition through a generator of tuples. The rows travel as Arrow batches."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _batch_rows(
            transform(row for batch in batches for row in _iter_tuples(batch.columns))
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*some), layout, strict=True)
            ]
            yield pa.record_batch(columns, layout)

    return rows.toDF(*[f"_{place}" for place in range(len(rows.columns))]).mapInArrow(
        run, schema
    )


def map_values(function: Callable, returns: str) -> Callable[..., Column]:
    """A column function from one that works on a row's values. They travel as Arrow batches."""
    kind = DataType.fromDDL(returns)
    layout = to_arrow_type(kind)

    def run(*columns: pa.Array) -> pa.Array:
        results = starmap(function, _iter_tuples(columns))
        parts = [
            pa.array(some, layout)
            for some in iter(lambda: list(islice(results, _MAX_BATCH_ROWS)), [])
        ]
        return pa.chunked_array(parts, layout).combine_chunks()

    return F.arrow_udf(run, kind)


def repeat_rows(rows: DataFrame, times: str, number: str) -> DataFrame:
    """Each row as often as its positive column ``times`` says, with a ``number`` from 0 instead of that column.

    It takes two steps, so that a row with very many repeats is expanded by many tasks.
    """
    runs = rows.withColumn(
        number, F.expr(f"explode(sequence(0, {times} - 1, {_MAX_REPEATS_PER_EXPLODE}))")
    )
    within_run = F.expr(
        f"explode(sequence({number}, least({number} + {_MAX_REPEATS_PER_EXPLODE}, {times}) - 1))"
    )
    return runs.repartition(*runs.columns).withColumn(number, within_run).drop(times)


def row_identity(key: str, text: str) -> Column:
    """What tells documents apart: the key, and a hash of the text in case keys are null or used twice."""
    return F.struct(
        column(key).alias("id"), F.xxhash64(text_or_empty(text)).alias("text_hash")
    )


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """``lookup`` for many or heavy rows of which few have a match. Those that cannot match skip the shuffle.

    The keys must have the same types on both sides.
    """
    table = table if is_file_scan(table) else pin(table)
    if fits_broadcast(table):
        return lookup(rows, table, keys, how)
    if how in ("inner", "left_semi"):
        return lookup(bloom_prefilter(rows, table, keys), table, keys, how)
    likely, others = split_by_match(rows, table, keys)
    return lookup(likely, table, keys, how).unionByName(others, True)


def filter_kept_rows(
    docs: DataFrame, verdicts: DataFrame, key: str, text: str
) -> DataFrame:
    """The documents that have no verdict (identity, kept) or are kept by it. Of a row judged twice, one stays."""
    tally = verdicts.groupBy("identity").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n")
    )
    identity = unique_column_name(docs, "_identity")
    contested = pin(
        tally.where("NOT kept OR n > 1").select(
            F.col("identity").alias(identity), "kept"
        )
    )
    # Verdicts may hold the key in a wider type, and equal numbers of different types hash differently.
    known = docs.withColumn(
        identity, row_identity(key, text).cast(contested.schema[identity].dataType)
    )
    kept = sparse_lookup(known, contested.select(identity), [identity], "left_anti")
    repeated = contested.where("kept").select(identity)
    if not repeated.isEmpty():
        kept = kept.union(
            sparse_lookup(known, repeated, [identity], "left_semi").dropDuplicates(
                [identity]
            )
        )
    return kept.drop(identity)
