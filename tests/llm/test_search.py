import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldspar.llm.norm_buckets import Bucket, TopK, Query
from foldspar.llm.search import Bm25, search
from foldspar.operators.materialize import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    terms_of,
    with_conflicting_columns,
)


def reference_bm25_search(docs, items, k: int, k1: int, b: int) -> Counter:
    doc_term_freqs = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    queries = defaultdict(set)
    n_docs = sum(bool(tf) for _, tf in doc_term_freqs)
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    hits = Counter()
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(tf: Counter, terms: set) -> int:
        length_norm = k1 * (100 - b + b * tf.total() * n_docs // n_terms)
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in terms & tf.keys()
        )

    for item_id, text in items:
        queries[item_id].update(terms_of(text))
    for item_id, terms in queries.items():
        ranked = sorted(
            (-score(tf, terms), doc_id)
            for doc_id, tf in doc_term_freqs
            if doc_id is not None
        )
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )
    return hits


def make_skewed_text(rng: random.Random, length: int) -> str:
    return " ".join(f"W{int(300 ** rng.random())}" for _ in range(length))


def make_items_df(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id string, text string")
    )


@pytest.mark.parametrize(
    ("k", "k1", "b", "tuning"),
    [
        (10, 8, 90, {}),
        (3, 12, 75, {"bucket_vectors": 7, "block_bytes": 30_000}),
        (1000, 0, 100, {}),
    ],
)
def test_search_matches_brute_force_on_edge_case_long_tied_and_duplicate_rows(
    spark, as_if_large, k, k1, b, tuning
):
    rng = random.Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        make_skewed_text(rng, 200_000),
        *(make_skewed_text(rng, rng.choice([2, 20, 90])) for _ in range(300)),
    ]
    docs = [
        *enumerate(texts + ["w7 w250 copy"] * 150),
        (None, "copy copy"),
        *[(-1, "twice w9")] * 2,
    ]
    items = [
        (str(n), text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *texts[10:40], "copy", make_skewed_text(rng, 9000)]
        )
    ]
    items += [(None, "twice"), (None, "W250, nowhere"), ("unknown", "nowhere")]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in docs], ids=[doc_id for doc_id, _ in docs])
    )
    hits = search(
        docs_df.repartition(3), make_items_df(spark, items), k, Bm25(k1, b), **tuning
    )
    assert Counter(map(tuple, hits.collect())) == reference_bm25_search(
        docs, items, k, k1, b
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "?"])],
)
def test_search_returns_no_hits_when_documents_or_queries_have_no_terms(
    spark, texts, items
):
    hits = search(
        documents(spark, texts), make_items_df(spark, [("q", text) for text in items])
    )
    assert hits.columns == ["item_id", "rank", "doc_id", "score"] and hits.isEmpty()


def make_norm_sorted_batch(matrix: np.ndarray) -> pa.RecordBatch:
    sparse_columns = {
        "terms": [np.flatnonzero(row) for row in matrix],
        "impacts": [row[row > 0] for row in matrix],
    }
    batch = pa.record_batch(
        {
            "id": np.arange(len(matrix)),
            "norm": np.linalg.norm(matrix, axis=1),
            **sparse_columns,
        }
    )
    return batch.sort_by([("norm", "descending")])


def make_query(weights: np.ndarray) -> Query:
    terms = np.argsort(-weights)[: np.count_nonzero(weights)]
    return Query(terms, weights[terms])


@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 20),
    st.sampled_from([2, 4, 10**6]),
)
def test_pruning_preserves_exact_top_k(seed, k, bucket_size, upper_bound):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, upper_bound, (60, 6)) * (rng.random((60, 6)) < 0.5)
    weights = rng.integers(0, 4, 6)
    top_k = TopK([make_query(weights)], np.ones(1, int), 6, k)
    vectors = make_norm_sorted_batch(matrix)
    for start in range(0, len(vectors), bucket_size):
        top_k.offer(vectors.slice(start, bucket_size))
    expected = sorted(
        (-score, vector_id) for vector_id, score in enumerate(matrix @ weights) if score
    )[:k]
    assert [(-hit["score"], hit["id"]) for hit in top_k.hits().to_pylist()] == expected


def test_norm_bounds_prune_buckets_and_coordinate_bounds_prune_most_vectors():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 1000, (500, 40)) * (rng.random((500, 40)) < 0.2)
    weights = np.r_[1:11, [0] * 30]
    top_k = TopK([make_query(weights)], np.ones(1, int), 40, 5)
    query = make_query(weights)
    top_k.offer(make_norm_sorted_batch(matrix))
    assert not len(top_k.in_reach(np.linalg.norm(matrix // 10, axis=1).max()))
    assert (
        5
        <= len(
            Bucket(make_norm_sorted_batch(matrix), 40).survivors(
                query, top_k.floors[0], 5
            )
        )
        < 100
    )
