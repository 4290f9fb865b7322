"""Pack documents into fixed-length sequences using best-fit bin packing with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., 2024). Chunks are hash-partitioned into
batches of bounded size, regardless of source or cluster, and each batch is packed independently, longest chunk
first. A batch's open bins are sorted by remaining capacity, and each has a bitmap of its sources and one of its
duplicate clusters. Each chunk goes into the fullest bin that has enough capacity and whose bitmaps show no
conflict.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, zip_longest
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.rows import map_rows, repeat_rows, row_identity
from foldspar.llm.text import (
    column,
    let,
    matches,
    text_or_empty,
    without_white_space,
    word_count,
)
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.session import get_shuffle_partitions

_CHUNK_SCHEMA = "id bigint, text_hash bigint, source string, cluster bigint, copy bigint, start bigint, length bigint"
_SEQUENCE_SCHEMA = """sequence_id bigint, n_words bigint, doc_ids array<bigint>, sources array<string>,
    starts array<bigint>, lengths array<bigint>, texts array<string>"""
_BINS_PER_BATCH = 1 << 24
_MAX_BATCH_CHUNKS = _BINS_PER_BATCH // 4

# Estimate used to size batches. A word takes at least two bytes, so a batch's chunk count and byte size are bounded.
_BYTES_PER_WORD = 4

# Up to this many duplicates of a row can share a batch. Each needs its own bin, and a batch has far more bins.
_DUPLICATES_PER_BATCH = 16


@dataclass(frozen=True)
class Conflicts:
    """Constraints on a sequence, in addition to the limit of one chunk per duplicate cluster.

    ``max_sources`` limits the number of distinct sources. ``apart`` lists pairs of sources that cannot share a
    sequence; a source paired with itself contributes at most one chunk per sequence.
    """

    max_sources: int | None = None
    apart: Collection[tuple[str | None, str | None]] = ()


class _Chunk(NamedTuple):
    id: int | None
    text_hash: int
    source: str | None
    cluster: int | None
    copy: int
    start: int
    length: int
    text: str | None = None


@dataclass(slots=True)
class _Bin:
    used: int = 0
    sources: int = 0
    clusters: int = 0


def best_fit(
    chunks: Sequence[tuple[int, str | None, int | None]],
    capacity: int,
    conflicts: Conflicts,
) -> Iterator[tuple[int, int]]:
    """Pack (length, source, cluster) chunks in the given order, yielding the bin index and offset of each.

    Ties on remaining capacity go to the oldest bin.
    """
    source_bits = {
        source: 1 << bit
        for bit, source in enumerate({source for _, source, _ in chunks})
    }
    shared_clusters = [
        name
        for name, n in Counter(cluster for *_, cluster in chunks).items()
        if n > 1 and name is not None
    ]
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(shared_clusters)}
    conflict_masks: Counter = Counter()
    for source_a, source_b in conflicts.apart:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)
    max_sources = conflicts.max_sources or len(source_bits)

    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source, cluster in chunks:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        conflict_mask = conflict_masks[source]
        for position in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            current_bin = bins[open_bins[position][1]]
            has_conflict = (
                current_bin.clusters & cluster_bit
                or current_bin.sources & conflict_mask
            )
            if (
                not has_conflict
                and (current_bin.sources | source_bit).bit_count() <= max_sources
            ):
                _, bin_index = open_bins.pop(position)
                break
        else:
            bin_index, current_bin = len(bins), _Bin()
            bins.append(current_bin)
        yield bin_index, current_bin.used
        current_bin.used += length
        current_bin.sources |= source_bit
        current_bin.clusters |= cluster_bit
        if current_bin.used < capacity:
            insort(open_bins, (capacity - current_bin.used, bin_index))


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    conflicts: Conflicts = Conflicts(),
    *,
    size: Column | None = None,
    cluster: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lot_pieces: int = 4096,
) -> DataFrame:
    """Assign document chunks to sequences, returning one row per chunk.

    ``sequence_id`` and ``offset`` locate the chunk in its sequence, and ``start`` and ``length`` in its document.
    Rows also include the document's integer key, ``text_hash``, ``source``, the hash of its ``cluster``, and
    ``copy``, a zero-based index over duplicate rows. Every token is assigned exactly once, and the result does not
    depend on row order or partitioning. A larger ``lot_pieces`` (chunks per batch) packs slightly more tightly.

    ``size`` is a row's token count and defaults to its word count. By default, texts that differ only in whitespace
    form a cluster. A null cluster conflicts with nothing, and a null source is treated like any other source.
    A document without tokens gets one row of length 0 and no sequence. Empty input produces empty output.
    """
    _validate_sizes(capacity, lot_pieces)
    size = word_count(text_or_empty(text)) if size is None else size
    metadata = _select_packing_metadata(
        docs,
        cluster,
        key,
        text,
        source,
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    distinct_docs = pin(
        metadata.groupBy(*metadata.columns).agg(F.count("*").alias("copies"))
    )
    n_chunks = (
        distinct_docs.selectExpr(
            f"sum(copies * greatest(ceil(size / {capacity}), 1))"
        ).first()[0]
        or 0
    )
    start = F.expr(f"explode(sequence(0, greatest(size - 1, 0), {capacity}))")
    exploded = repeat_rows(distinct_docs, "copies", "copy").withColumn("start", start)
    chunks = exploded.withColumn(
        "length", F.expr(f"least(size - start, {capacity})")
    ).drop("size")

    def generate_placements(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _pack_batches(rows, capacity, conflicts):
            yield from (
                (sequence_id, offset, *chunk[:-1])
                for (sequence_id, offset), chunk in batch
            )

    batches = _partition_into_batches(chunks, n_chunks // lot_pieces + 1)
    return map_rows(
        batches,
        generate_placements,
        f"sequence_id bigint, offset bigint, {_CHUNK_SCHEMA}",
    ).withColumnRenamed("id", key)


def pack_texts(
    docs: DataFrame,
    capacity: int = 2048,
    conflicts: Conflicts = Conflicts(),
    *,
    cluster: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lot_pieces: int = 4096,
) -> DataFrame:
    """Pack by word count like :func:`pack_documents`, returning one row per sequence. Texts are shuffled once.

    Each row has ``sequence_id``, ``n_words``, and its chunks in order as the arrays ``doc_ids``, ``sources``,
    ``starts``, ``lengths`` and ``texts``. Unsplit documents are unchanged, and concatenating the chunks of a split
    document restores it. Texts that are null or have no words are dropped, and duplicate rows are packed once
    per occurrence.
    """
    _validate_sizes(capacity, lot_pieces)
    prepared_docs = _select_packing_metadata(
        docs, cluster, key, text, source, text_or_empty(text).alias("text")
    )
    chunk_estimate = F.sum(
        1 + F.octet_length("text") / (_BYTES_PER_WORD * capacity)
    ).alias("load")
    doc_stats = prepared_docs.groupBy("id", "text_hash").agg(
        F.count("*").alias("copies"), chunk_estimate
    )
    n_chunks, max_copies = doc_stats.agg(
        *map(F.zeroifnull, [F.sum(F.floor("load")), F.max("copies")])
    ).first()
    if max_copies > _DUPLICATES_PER_BATCH:
        numbered = _number_duplicates(
            prepared_docs,
            pin(doc_stats.filter(F.col("copies") > _DUPLICATES_PER_BATCH)),
        )
    else:
        numbered = prepared_docs.withColumn("copy", F.lit(0))
    chunk_expr = F.posexplode(
        matches(F.col("text"), rf"\G\s*+(?:\S++\s*+){{1,{capacity}}}+")
    ).alias("start", "text")
    exploded = numbered.select(*numbered.drop("text").columns, chunk_expr)
    chunks = exploded.withColumns(
        {
            "start": F.col("start").cast("bigint") * capacity,
            "length": word_count(F.col("text")),
        }
    )

    def generate_sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _pack_batches(rows, capacity, conflicts):
            sequences = defaultdict(list)
            for (sequence_id, _), chunk in batch:
                sequences[sequence_id].append(
                    (chunk.id, chunk.source, chunk.start, chunk.length, chunk.text)
                )
            for sequence_id, sequence_chunks in sequences.items():
                ids, sources, starts, lengths, texts = map(list, zip(*sequence_chunks))
                yield sequence_id, sum(lengths), ids, sources, starts, lengths, texts

    return map_rows(
        _partition_into_batches(chunks, n_chunks // lot_pieces + 1),
        generate_sequences,
        _SEQUENCE_SCHEMA,
    )


def _validate_sizes(capacity: int, lot_pieces: int) -> None:
    if capacity < 1 or not 0 < lot_pieces <= _MAX_BATCH_CHUNKS:
        raise ValueError(
            f"capacity must be positive, and lot_pieces within 1..{_MAX_BATCH_CHUNKS}"
        )


def _select_packing_metadata(
    docs: DataFrame,
    cluster: Column | None,
    key: str,
    text: str,
    source: str,
    extra_column: Column,
) -> DataFrame:
    cluster = without_white_space(text_or_empty(text)) if cluster is None else cluster
    identity = row_identity(key, text)
    return docs.select(
        identity["id"].cast("bigint").alias("id"),
        identity["text_hash"].alias("text_hash"),
        column(source).cast("string").alias("source"),
        let(cluster, lambda value: F.when(value.isNotNull(), F.xxhash64(value))).alias(
            "cluster"
        ),
        extra_column,
    )


def _number_duplicates(docs: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Number the duplicates of rows matching ``hot_keys`` to spread them across batches. Other rows get ``copy`` 0."""
    hot_rows, other_rows = (
        lookup(docs, hot_keys, ["id", "text_hash"], how)
        for how in ("left_semi", "left_anti")
    )
    copy_counts = hot_rows.groupBy(*hot_rows.columns).agg(F.count("*").alias("copies"))
    return repeat_rows(copy_counts, "copies", "copy").unionByName(
        other_rows.withColumn("copy", F.lit(0))
    )


def _partition_into_batches(chunks: DataFrame, n_batches: int) -> DataFrame:
    """Prepend a batch ID column, ``lot``, partition by it, and sort each batch by descending chunk length."""
    key_columns = ["id", "text_hash", "source", "cluster", "copy", "start"]
    fields = [name for name in _Chunk._fields if name in chunks.columns]
    batched = chunks.select(
        F.pmod(F.xxhash64(*key_columns), F.lit(n_batches)).alias("lot"), *fields
    )
    # Batches are evenly sized, so assign them round-robin. Hashing would give some partitions several and others none.
    n_partitions = min(n_batches, get_shuffle_partitions(chunks.sparkSession))
    partitioned = batched.repartitionById(
        n_partitions, (F.col("lot") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("lot", F.desc("length"), *key_columns)


def _pack_batches(
    rows: Iterator[tuple], capacity: int, conflicts: Conflicts
) -> Iterator[Iterator[tuple]]:
    """Yield the ((sequence_id, offset), chunk) pairs of each batch. Empty chunks come last, with a null placement."""
    for batch_id, batch_rows in groupby(rows, itemgetter(0)):
        chunks = [_Chunk(*row[1:]) for row in batch_rows]
        items = [
            (chunk.length, chunk.source, chunk.cluster)
            for chunk in chunks
            if chunk.length
        ]
        placements = [
            (batch_id * _BINS_PER_BATCH + bin_index, offset)
            for bin_index, offset in best_fit(items, capacity, conflicts)
        ]
        yield zip_longest(placements, chunks, fillvalue=(None, None))
