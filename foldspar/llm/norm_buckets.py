"""Maximum inner product search over buckets of sparse vectors, based on LEMP (Teflioudi et al., 2015).

Coordinates and weights are non-negative integers. Bounds are computed in floating point with a small safety margin,
so pruning can produce false positives but never false negatives. Scores are exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldspar.llm.terms import segment_sums

# Large enough to cover rounding error in a bound, and small enough not to weaken pruning.
BOUND_SAFETY_FACTOR = 1 + 1e-6

# Skip a query's lowest-weight coordinates if together they can contribute at most this fraction of its threshold.
_UNSCANNED_SHARE = 0.5


class Query(NamedTuple):
    """A sparse query vector, with coordinates sorted by descending weight."""

    terms: np.ndarray
    weights: np.ndarray

    @property
    def norm(self) -> float:
        return float(np.linalg.norm(self.weights))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class Bucket:
    """Vectors (``norm``, ``terms``, ``impacts``) of similar norm, with both a forward and an inverted index."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int):
        self.norms = batch["norm"].to_numpy()
        self.sizes = batch["terms"].value_lengths().to_numpy()
        self.terms, self.impacts = (
            batch[name].flatten().to_numpy() for name in ("terms", "impacts")
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.dimensions = dimensions

        by_term = np.argsort(
            self.terms.astype(np.min_scalar_type(dimensions)), kind="stable"
        )
        self.holders = np.repeat(np.arange(len(batch)), self.sizes)[by_term]
        self.held = self.impacts[by_term].astype(float)
        self.list_sizes = np.bincount(self.terms, minlength=dimensions)
        self.list_starts = np.cumsum(self.list_sizes) - self.list_sizes
        self.peaks = np.zeros(dimensions)
        self.peaks[self.list_sizes > 0] = np.maximum.reduceat(
            self.held, self.list_starts[self.list_sizes > 0]
        )
        self._dense_query = np.zeros(dimensions, np.int64)

    def survivors(self, query: Query, threshold: int, k: int) -> np.ndarray:
        """Return the indices of vectors that may reach the positive ``threshold`` and rank in the bucket's top k.

        The posting lists of the query's highest-weight coordinates give partial scores. The remainder is bounded both
        by the other coordinates' maximum contribution in this bucket and by the product of the residual norms.
        """
        term_bounds = query.weights * self.peaks[query.terms]
        n_scanned = np.count_nonzero(
            np.cumsum(term_bounds[::-1]) >= _UNSCANNED_SHARE * threshold
        )
        sizes = self.list_sizes[query.terms[:n_scanned]]
        entries = _concat_ranges(self.list_starts[query.terms[:n_scanned]], sizes)
        vector_indices = self.holders[entries]
        impacts = self.held[entries]
        partial_scores = np.bincount(
            vector_indices,
            impacts * np.repeat(query.weights[:n_scanned], sizes),
            len(self.norms),
        )
        residual_norms = np.sqrt(
            BOUND_SAFETY_FACTOR * self.norms**2
            - np.bincount(vector_indices, impacts * impacts, len(self.norms))
        )
        residual_bounds = np.minimum(
            term_bounds[n_scanned:].sum(),
            np.linalg.norm(query.weights[n_scanned:]) * residual_norms,
        )
        kth_partial_score = (
            np.partition(partial_scores, -k)[-k] if len(partial_scores) >= k else 0
        )
        return np.flatnonzero(
            (partial_scores + residual_bounds) * BOUND_SAFETY_FACTOR
            >= max(threshold, kth_partial_score)
        )

    def scores(self, query: Query, vector_indices: np.ndarray) -> np.ndarray:
        """Return the exact inner products of the query with the selected vectors."""
        entries = _concat_ranges(
            self.starts[vector_indices], self.sizes[vector_indices]
        )
        self._dense_query[query.terms] = query.weights
        products = self._dense_query[self.terms[entries]] * self.impacts[entries]
        self._dense_query[query.terms] = 0
        return segment_sums(products, self.sizes[vector_indices])


class TopK:
    """Running top-k (score, id) pairs per query. ``floors`` holds each query's minimum qualifying score."""

    def __init__(
        self, queries: list[Query], thresholds: np.ndarray, dimensions: int, k: int
    ):
        self.queries = queries
        self.floors = thresholds.copy()
        self.dimensions = dimensions
        self.k = k
        self.norms = np.array([query.norm for query in queries])
        self.best = [np.empty((2, 0), np.int64)] * len(queries)

    def in_reach(self, norm: float) -> np.ndarray:
        """Return the indices of queries whose Cauchy-Schwarz bound for this vector norm meets their threshold."""
        return np.flatnonzero(self.norms * norm * BOUND_SAFETY_FACTOR >= self.floors)

    def offer(self, batch: pa.RecordBatch) -> None:
        """Update the top k from a bucket whose first vector has the largest norm. Skip it if no query can match."""
        query_indices = self.in_reach(batch["norm"][0].as_py())
        if not len(query_indices):
            return
        bucket = Bucket(batch, self.dimensions)
        ids = batch["id"].to_numpy()
        for query_index in query_indices:
            query = self.queries[query_index]
            candidates = bucket.survivors(query, self.floors[query_index], self.k)
            if len(candidates):
                merged = np.hstack(
                    [
                        self.best[query_index],
                        [bucket.scores(query, candidates), ids[candidates]],
                    ]
                )
                merged = merged[:, merged[0] >= self.floors[query_index]]
                self.best[query_index] = merged[
                    :, np.lexsort([merged[1], -merged[0]])[: self.k]
                ]
                if merged.shape[1] >= self.k:
                    self.floors[query_index] = self.best[query_index][0, -1]

    def hits(self) -> pa.RecordBatch:
        scores, ids = np.hstack(self.best)
        query_indices = np.repeat(
            np.arange(len(self.best)), [query_hits.shape[1] for query_hits in self.best]
        )
        return pa.record_batch({"query": query_indices, "id": ids, "score": scores})
