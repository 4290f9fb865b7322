"""Exact top-k lexical search with BM25 scoring.

A score is the inner product of a query's term weights and a document's impact vector. Each task sorts its vectors by
norm and searches them bucket by bucket, as described in :mod:`foldspar.llm.norm_buckets`. A first pass searches the
highest-norm vectors in the corpus, so later tasks start with high score thresholds and the lowest-norm vectors are
pruned. Only each task's top hits are shuffled, never texts or vectors, so frequent terms and duplicates cause no skew.

Queries are sent to tasks in blocks of bounded size, and vectors contain only the terms of the current block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldspar.llm.norm_buckets import BOUND_SAFETY_FACTOR, TopK, Query
from foldspar.llm.terms import chunk_slices, segment_sums, split_terms
from foldspar.llm.text import column, text_or_empty
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import (
    collect_bounded,
    pin,
    release,
    create_small_dataframe,
)
from foldspar.operators.matrices import sum_batches
from foldspar.operators.ordering import Ordering, running_sum

# Maximum text size of a query block, excluding its first query. Each row also counts a fixed overhead.
BLOCK_BYTES = 2 << 20
_BYTES_PER_QUERY = 64

BUCKET_VECTORS = 1024

_FIRST_WAVE_SHARE = 0.2
_IMPACT_SCALE = 10**6


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25: k1 is in tenths, b in percent, weights in thousandths and impacts in millionths."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be between 0 and 100"
            )

    @staticmethod
    def weights(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Compute each term's IDF weight from its document frequency."""
        return np.array(
            [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                for n in doc_freqs.tolist()
            ],
            int,
        )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """For each document length, return the term frequency (in thousandths) that gives half the maximum impact."""
        # Use Python integers because the product can overflow 64 bits in a large corpus.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        scaled_counts = 1000 * counts.astype(np.int64)
        return _IMPACT_SCALE * scaled_counts // (scaled_counts + damping)


def _to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(sizes)].astype(np.int32), values.astype(np.int32)
    )


def _count_terms_by_owner(
    owners: np.ndarray, terms: np.ndarray, n_owners: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term count per owner (document or query), then term IDs and frequencies ordered by owner."""
    pairs, counts = np.unique(owners.astype(np.int64) << 32 | terms, return_counts=True)
    return np.bincount(pairs >> 32, minlength=n_owners), pairs & 0xFFFFFFFF, counts


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` and the IDs and frequencies of its in-vocabulary terms."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            words = split_terms(chunk["text"])
            term_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
            sizes, terms, counts = _count_terms_by_owner(
                words.owners[term_ids >= 0], term_ids[term_ids >= 0], len(chunk)
            )
            columns = [
                chunk["id"],
                words.counts,
                _to_list_array(sizes, terms),
                _to_list_array(sizes, counts),
            ]
            yield pa.record_batch(columns, ["id", "length", "terms", "counts"])

    return docs.mapInArrow(
        count_terms, "id bigint, length bigint, terms array<int>, counts array<int>"
    )


def _corpus_statistics(
    term_counts: DataFrame, dimensions: int
) -> tuple[int, int, np.ndarray]:
    """Return the non-empty document count, the total term count and each vocabulary term's document frequency."""

    def summarise(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        lengths = batch["length"].to_numpy()
        terms = batch["terms"].flatten().to_numpy()
        return {
            "sums": np.r_[
                np.count_nonzero(lengths),
                lengths.sum(),
                np.bincount(terms, minlength=dimensions),
            ]
        }

    sums = sum_batches(term_counts.select("length", "terms"), summarise).get(
        "sums", np.zeros(2 + dimensions, int)
    )
    return int(sums[0]), int(sums[1]), sums[2:]


def _impact_vectors(
    term_counts: DataFrame, scoring: Bm25, n_docs: int, n_terms: int
) -> DataFrame:
    def compute_impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            damping = np.repeat(
                scoring.damping(batch["length"].to_numpy(), n_docs, n_terms), sizes
            )
            impacts = scoring.impacts(batch["counts"].flatten().to_numpy(), damping)
            norms = np.sqrt(segment_sums(impacts.astype(float) ** 2, sizes))
            columns = [
                batch["id"],
                norms,
                batch["terms"],
                _to_list_array(sizes, impacts),
            ]
            yield pa.record_batch(columns, ["id", "norm", "terms", "impacts"])

    searchable = term_counts.filter("id IS NOT NULL AND size(terms) > 0")
    return searchable.mapInArrow(
        compute_impacts, "id bigint, norm double, terms array<int>, impacts array<int>"
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    return hits.select("query", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _top_k_inner_products(
    vectors: DataFrame, queries: list[Query], dimensions: int, k: int, bucket_size: int
) -> DataFrame:
    """Return each query's top k materialized vectors as ``query`` (its list index), ``rank``, ``id`` and ``score``."""

    def run_search_pass(subset: DataFrame, thresholds: np.ndarray) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopK(queries, thresholds, dimensions, k)
            for batch in batches:
                for start in range(0, len(batch), bucket_size):
                    top_k.offer(batch.slice(start, bucket_size))
            yield top_k.hits()

        min_norms = [
            threshold / query.norm / BOUND_SAFETY_FACTOR
            for threshold, query in zip(thresholds.tolist(), queries)
            if query.norm
        ]
        candidates = subset.filter(F.col("norm") >= min(min_norms, default=math.inf))
        return candidates.sortWithinPartitions(F.desc("norm")).mapInArrow(
            scan_partition, "query bigint, id bigint, score bigint"
        )

    is_high_norm = F.col("norm") > max(
        vectors.approxQuantile("norm", [1 - _FIRST_WAVE_SHARE], 0.01), default=0.0
    )
    thresholds = np.ones(len(queries), np.int64)
    first_pass_hits = pin(
        _rank_hits(run_search_pass(vectors.filter(is_high_norm), thresholds), k)
    )
    for kth_hit in collect_bounded(
        first_pass_hits.filter(F.col("rank") == k), "queries", len(queries)
    ):
        thresholds[kth_hit.query] = kth_hit.score
    top_hits = pin(
        _rank_hits(
            first_pass_hits.drop("rank").union(
                run_search_pass(vectors.filter(~is_high_norm), thresholds)
            ),
            k,
        )
    )
    release(first_pass_hits)
    return top_hits


def _search_block(
    docs: DataFrame, block: DataFrame, scoring: Bm25, k: int, bucket_size: int
) -> DataFrame:
    rows = block.toArrow()
    query_keys = rows["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = split_terms(rows["text"].combine_chunks())
    encoded = words.values.dictionary_encode()
    sizes, terms, _ = _count_terms_by_owner(
        query_keys.indices.to_numpy()[words.owners],
        encoded.indices.to_numpy(),
        len(query_keys.dictionary),
    )

    term_counts = pin(_term_counts(docs, encoded.dictionary))
    n_docs, n_terms, doc_freqs = _corpus_statistics(
        term_counts, len(encoded.dictionary)
    )
    vectors = pin(_impact_vectors(term_counts, scoring, n_docs, n_terms))
    release(term_counts)

    # Terms absent from the corpus contribute to no score and would only loosen the pruning bounds.
    weights = scoring.weights(doc_freqs, n_docs) * (doc_freqs > 0)
    terms_by_weight = (
        ids[np.argsort(-weights[ids])] for ids in np.split(terms, np.cumsum(sizes)[:-1])
    )
    top_hits = _top_k_inner_products(
        vectors,
        [Query(ids, weights[ids]) for ids in terms_by_weight],
        len(weights),
        k,
        bucket_size,
    )
    release(vectors)
    key_table = pa.table(
        {"item": query_keys.dictionary, "query": np.arange(len(sizes))}
    )
    key_lookup = docs.sparkSession.createDataFrame(
        key_table, StructType([block.schema["item"]]).add("query", "long")
    )
    return top_hits.join(F.broadcast(key_lookup), "query").select(
        "item", "rank", "id", "score"
    )


def _split_query_blocks(queries: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split queries by byte size into blocks small enough to collect. Rows with the same ``item`` share a block."""
    size = F.sum(F.octet_length("text").cast("bigint") + _BYTES_PER_QUERY).alias(
        "bytes"
    )
    total_bytes = queries.agg(size).first().bytes
    if total_bytes is None or total_bytes <= block_bytes:
        return [queries] if total_bytes else []
    end_offsets = Ordering(["item"]).scan(
        queries.groupBy("item").agg(size), {"bytes": running_sum("bytes")}
    )
    assigned = pin(
        lookup(
            queries,
            end_offsets.selectExpr("item", f"bytes DIV {block_bytes} AS block"),
            ["item"],
        ),
        ["block"],
    )
    block_ids = collect_bounded(
        assigned.select("block").distinct(), "blocks", total_bytes // block_bytes + 1
    )
    return [
        assigned.filter(F.col("block") == row.block).drop("block") for row in block_ids
    ]


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    key: str = "doc_id",
    query_key: str = "item_id",
    text: str = "text",
    bucket_vectors: int = BUCKET_VECTORS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` positive-scoring documents: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    Ties are broken by ascending ``key``, which must be an integer. ``docs`` is not deduplicated, so a duplicate may be
    returned more than once. Documents with a null key count towards corpus statistics but are never returned. Rows of
    ``queries`` with the same key, including null, form one query in which each term counts once. Long texts are never
    truncated; null or empty text has no terms and matches nothing. ``bucket_vectors`` and ``block_bytes`` affect only
    runtime and memory use.
    """
    if min(k, bucket_vectors, block_bytes) < 1:
        raise ValueError("k, bucket_vectors and block_bytes must be positive")
    docs = docs.select(
        column(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    queries = queries.select(
        column(query_key).alias("item"), text_or_empty(text).alias("text")
    )
    schema = f"item_id {queries.schema['item'].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    block_hits = (
        _search_block(docs, block, scoring, k, bucket_vectors)
        for block in _split_query_blocks(queries, block_bytes)
    )
    return reduce(
        DataFrame.union,
        block_hits,
        create_small_dataframe(docs.sparkSession, [], schema),
    )
