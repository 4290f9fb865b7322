"""NumPy helpers for Spark tasks: record batches as matrices, and tree aggregation of additive summaries."""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from foldspar.operators.materialize import MAX_COLLECTED_ROWS, pin, release

# Approximate maximum number of partial summaries merged by any one task or by the driver.
FAN_IN = 64

# If the partial summaries of one pass exceed this size, an extra task merges them before they reach the driver.
_MAX_UNMERGED_BYTES = 2 << 20

# Readers load thousands of rows of a file at once, and each row is a whole block, so limit the blocks per file.
_BLOCKS_PER_FILE = 32
_ROWS_PER_FILE = 1 << 18

Arrays = dict[str, np.ndarray]


def _is_list_array(values: pa.Array) -> bool:
    return pa.types.is_list(values.type) or pa.types.is_large_list(values.type)


def to_matrix(values: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a column of numbers or equal-length arrays to a matrix of doubles, with NaN for null."""
    if not _is_list_array(values):
        return values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)[
            :, None
        ]
    flat = to_matrix(values.flatten())
    num_valid = len(values) - values.null_count
    width = flat.size // max(num_valid, 1) if width is None else width
    if not values.null_count:
        return flat.reshape(num_valid, width)
    matrix = np.full((len(values), width), np.nan)
    matrix[values.is_valid().to_numpy(zero_copy_only=False)] = flat.reshape(
        num_valid, width
    )
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays; a row containing NaN becomes null."""
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(np.isnan(matrix).any(axis=1))
    )


def affine_map(
    vector: Column | str, matrix: np.ndarray, offset: np.ndarray | float = 0.0
) -> Column:
    """Compute ``vector @ matrix + offset`` for an array column; null if the array or any element is null."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors, len(matrix)) @ matrix + offset)

    return multiply(vector)


def pivot_to_vectors(entries: DataFrame, width: int) -> DataFrame:
    """Pivot (key, index, value) entries into one ``vector`` per key, with null for missing, null or NaN entries.

    A key must have at most one entry per index from 0 to ``width - 1``. Runtime is linear in the number of entries,
    whereas one aggregate per index would take ``width`` times as long.
    """
    key_field = entries.schema[0]

    def build_vectors(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        """Return one vector per key in the batch, and the row offset where the last key starts."""
        keys = batch[0].dictionary_encode(null_encoding="encode")
        key_indices = keys.indices.to_numpy()
        matrix = np.full((len(keys.dictionary), width), np.nan)
        matrix[key_indices, batch[1].to_numpy()] = to_matrix(batch[2])[:, 0]
        offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * width)
        vectors = pa.ListArray.from_arrays(
            offsets, pa.array(matrix.ravel(), from_pandas=True)
        )
        return pa.record_batch(
            [keys.dictionary, vectors], [key_field.name, "vector"]
        ), int(key_indices.searchsorted(key_indices[-1]))

    def pivot_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            vectors, last_key_start = build_vectors(combined)
            pending = [combined.slice(last_key_start)]
            yield vectors.slice(0, len(vectors) - 1)
        yield from (build_vectors(batch)[0] for batch in pending)

    schema = StructType([key_field]).add("vector", ArrayType(DoubleType()))
    return (
        entries.repartition(key_field.name)
        .sortWithinPartitions(key_field.name)
        .mapInArrow(pivot_partition, schema)
    )


def group_row_indices(keys: pa.Array) -> list[tuple[Hashable, np.ndarray]]:
    """Return each distinct key in a batch, including null, with its row indices. A row may hold a list of keys."""
    if _is_list_array(keys):
        parent_indices = keys.value_parent_indices().to_numpy()
        return [
            (key, parent_indices[indices])
            for key, indices in group_row_indices(keys.flatten())
        ]
    encoded = keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return list(zip(encoded.dictionary.to_pylist(), row_indices, strict=False))


def membership_mask(groups: pa.Array, keys: Sequence[Hashable]) -> np.ndarray:
    """Return a boolean group membership mask indexed by (key, row). A row may belong to several groups."""
    mask = np.zeros((len(keys), len(groups)), bool)
    indices_by_key = dict(group_row_indices(groups))
    for key_mask, key in zip(mask, keys, strict=True):
        key_mask[indices_by_key.get(key, [])] = True
    return mask


def uniform_draws(hashes: np.ndarray, *seeds: int) -> np.ndarray:
    """Map each 64-bit hash to a uniform value in [0, 1). Different seeds give independent values."""
    mixed = hashes.view(np.uint64) ^ np.random.SeedSequence(seeds).generate_state(
        1, np.uint64
    )
    # The shifts and multipliers of the SplitMix64 generator.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
    return (mixed >> 11) / 2.0**53


def _add_summaries(total: dict, more: dict) -> dict:
    for key, summary in more.items():
        total[key] = total[key] + summary if key in total else summary
    if len(total) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"summaries can be collected for at most {MAX_COLLECTED_ROWS} groups"
        )
    return total


def _serialize_total(summaries: Iterable[dict], kind: type | None) -> bytes:
    """Sum and serialize the summaries, with compression because histograms and indicator products are mostly zeros."""
    total = reduce(_add_summaries, summaries, {})
    buffer = pa.BufferOutputStream()
    with pa.CompressedOutputStream(buffer, "zstd") as stream:
        stream.write(
            pickle.dumps(
                {
                    key: vars(summary) if kind else summary
                    for key, summary in total.items()
                }
            )
        )
    return buffer.getvalue().to_pybytes()


def _deserialize_total(payload: bytes, kind: type | None) -> dict:
    total = pickle.loads(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read()
    )
    return {key: kind(**fields) if kind else fields for key, fields in total.items()}


def _merge_partials(
    partials: RDD, kind: type | None, large: bool
) -> dict[Hashable, Any]:
    """Tree-reduce serialized partial sums, given as single-field rows. If ``large``, collect only the final sum."""
    fan_in = FAN_IN

    def key_by_reducer(
        partition_id: int, rows: Iterator[tuple[bytes]]
    ) -> Iterator[tuple[int, tuple[int, bytes]]]:
        return ((partition_id // fan_in, (partition_id, row[0])) for row in rows)

    def merge_partition(
        records: Iterator[tuple[int, tuple[int, bytes]]],
    ) -> list[tuple[bytes]]:
        return [
            (
                _serialize_total(
                    (
                        _deserialize_total(payload, kind)
                        for _, (_, payload) in sorted(records)
                    ),
                    kind,
                ),
            )
        ]

    while (num_partitions := partials.getNumPartitions()) > (1 if large else fan_in):
        partials = (
            partials.mapPartitionsWithIndex(key_by_reducer)
            .partitionBy(-(-num_partitions // fan_in), int)
            .mapPartitions(merge_partition)
        )
    collected = partials.collect()
    partials.cleanShuffleDependencies()
    return reduce(
        _add_summaries, (_deserialize_total(row[0], kind) for row in collected), {}
    )


def sum_batches(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], dict[Hashable, Any]],
    kind: type | None = None,
    batch_rows: int | None = None,
) -> dict[Hashable, Any]:
    """Summarize each record batch and sum the summaries by key.

    A summary is a fixed-size array, or an instance of the dataclass ``kind`` that supports ``+``. Tasks
    hold one batch at a time and emit one summary per key, so no rows are shuffled and key skew
    adds no cost. Set ``batch_rows`` when a summary is larger than one of Spark's batches.

    Upstream shuffle files are cleaned up immediately rather than at the next JVM garbage collection.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = _rebatch(batches, batch_rows) if batch_rows else filter(len, batches)
        yield pa.record_batch(
            {"summary": [_serialize_total(map(summarize, batches), kind)]}
        )

    return _merge_partials(
        rows.mapInArrow(summarize_partition, "summary binary").rdd,
        kind,
        large=bool(batch_rows),
    )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size`` rows; the last batch may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= size:
            combined = pa.concat_batches(pending)
            pending = [combined.slice(size)]
            yield combined.slice(0, size)
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, sorted ascending by column ``name``, so that no key is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        values = combined[name].to_numpy()
        last_key_start = int(values.searchsorted(values[-1]))
        pending = [combined.slice(last_key_start)]
        if last_key_start:
            yield combined.slice(0, last_key_start)
    yield from pending


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["block"]
    )


class Blocks:
    """Record batches converted to arrays once, for iterative learners that aggregate them hundreds of times.

    Blocks are written to the shared checkpoint folder and cached from there, so losing an executor only costs a reread.
    Each pass runs on the cached RDD, because replanning a query would take longer than a pass over a small table.
    Use as a context manager to free both copies on exit. A block is one of Spark's batches, or ``block_rows`` rows.
    If partitions are sorted by an integer column, pass it as ``group_col`` to keep rows with equal values in one block.
    """

    def __init__(
        self,
        rows: DataFrame,
        to_arrays: Callable[[pa.RecordBatch], Arrays],
        block_rows: int | None = None,
        group_col: str | None = None,
    ):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            batches = _rebatch(batches, block_rows) if block_rows else batches
            return map(
                to_arrays, _rebatch_by_key(batches, group_col) if group_col else batches
            )

        self._per_file = min(_BLOCKS_PER_FILE, -(-_ROWS_PER_FILE // (block_rows or 1)))
        self._has_large_sums = False
        self._store(rows, build_blocks)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()
        release(self._table)

    def sum(
        self,
        summarize: Callable[[Arrays], dict[Hashable, Any]],
        kind: type | None = None,
    ) -> dict[Hashable, Any]:
        """Summarize each block and sum the summaries by key, as in :func:`sum_batches`."""
        return self.sum_partitions(lambda blocks: map(summarize, blocks), kind)

    def sum_partitions(
        self,
        summarize: Callable[[Iterator[Arrays]], Iterable[dict[Hashable, Any]]],
        kind: type | None = None,
    ) -> dict[Hashable, Any]:
        """Like :meth:`sum`, for computations that keep state across the blocks of a partition."""

        def summarize_partition(payloads: Iterator[bytes]) -> list[tuple[bytes]]:
            return [(_serialize_total(summarize(map(pickle.loads, payloads)), kind),)]

        total = _merge_partials(
            self._cached.mapPartitions(summarize_partition), kind, self._has_large_sums
        )
        if not self._has_large_sums:
            self._has_large_sums = (
                len(pickle.dumps(total)) * self._cached.getNumPartitions()
                > _MAX_UNMERGED_BYTES
            )
        return total

    def export(
        self, to_batch: Callable[[Arrays], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Convert each block to rows and materialize them as a table, for results too large to collect."""
        return pin(
            self._table.mapInArrow(
                lambda batches: map(to_batch, _deserialize_blocks(batches)), schema
            )
        )

    def update(self, compute_updates: Callable[[Arrays], Arrays]) -> None:
        """Update each block with the arrays that ``compute_updates`` returns for it."""

        def update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            return (
                block | compute_updates(block) for block in _deserialize_blocks(batches)
            )

        old_table, old_cache = self._table, self._cached
        self._store(old_table, update_blocks)
        old_cache.unpersist()
        release(old_table)

    def _store(
        self,
        rows: DataFrame,
        build_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": [pickle.dumps(block)]})
                for block in build_blocks(filter(len, batches))
            )

        self._table = pin(
            rows.mapInArrow(serialize_blocks, "block binary"),
            maxRecordsPerFile=self._per_file,
        )
        self._cached = self._table.rdd.map(lambda row: row.block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
