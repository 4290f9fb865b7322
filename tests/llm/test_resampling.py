import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from foldspar.llm.quickselect import select_kth_key, rank_top_k
from foldspar.llm.resampling import (
    HashedNgrams,
    ImportanceModel,
    sample_by_importance,
    filter_sampled,
)
from foldspar.operators.materialize import pin
from foldspar.sources.saved import load, save
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    terms_of,
    with_conflicting_columns,
)
from tests.support import collect_column


def reference_resample(
    ids, texts, targets, grams: HashedNgrams, percent: int
) -> Counter:
    def hash_ngrams(text):
        words = terms_of(text)
        lengths = range(grams.shortest, grams.longest + 1)
        ngrams = (
            words[start : start + n]
            for n in lengths
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % grams.buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_ngrams(text))
        for corpus in (texts, targets)
    )
    smoothed_totals = (
        raw_counts.total() + grams.buckets,
        target_counts.total() + grams.buckets,
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * smoothed_totals[0]
                / ((raw_counts[b] + 1) * smoothed_totals[1])
            )
        )
        for b in raw_counts
    }
    rows = []
    for doc_id, text in zip(ids, texts, strict=True):
        doc_buckets = hash_ngrams(text)
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append(
            [
                doc_id,
                len(terms_of(text)),
                len(doc_buckets),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = sorted(
        (row for row in rows if row[1] >= 20),
        key=lambda row: (-row[4], row[0] is not None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(
    ("grams", "percent"),
    [
        (HashedNgrams(1, 1, 97), 30),
        (HashedNgrams(1, 2), 100),
        (HashedNgrams(3, 4, 1000), 0),
    ],
)
def test_sampling_matches_reference_on_edge_case_long_and_duplicate_rows(
    spark, as_if_large, grams, percent
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 400) * 300,
        *(prose(seed, 15 + seed % 30) for seed in range(150)),
    ]
    ids = [*range(len(texts)), None, *[9] * 70]
    texts = [*texts, prose(1), *[prose(2)] * 70]
    targets = [prose(2), prose(40), None, prose(40)]
    docs = with_conflicting_columns(documents(spark, texts, ids=ids)).repartition(3)
    model = ImportanceModel.fit(
        docs, with_conflicting_columns(documents(spark, targets)), grams
    )
    actual = Counter(
        (row.identity.id, *row[1:])
        for row in sample_by_importance(docs, model, percent).collect()
    )
    assert actual == reference_resample(ids, texts, targets, grams, percent)


def test_saved_model_samples_mostly_documents_similar_to_target(spark, workspace):
    def make_topic_text(topic: str, seed: int) -> str:
        return " ".join(
            f"{topic}{number}"
            for number in random.Random(seed).choices(range(40), k=60)
        )

    docs = with_conflicting_columns(
        documents(
            spark, [make_topic_text("ship" if n % 4 else "tree", n) for n in range(200)]
        )
    )
    target = documents(spark, [make_topic_text("tree", -n) for n in range(1, 60)])
    save(workspace, "model", ImportanceModel.fit(docs, target, HashedNgrams(1, 1)))
    sampled = filter_sampled(
        docs, sample_by_importance(docs, load(workspace, "model"), 10)
    )
    assert sorted(sampled.columns) == sorted(docs.columns) and collect_column(
        sampled, "rank", "rank"
    ) == list(range(1, 21))
    assert sampled.filter("text LIKE 'tree%' AND weight = 'mine'").count() >= 18


def test_handles_empty_raw_or_target_corpus(spark):
    docs = documents(spark, [prose(seed) for seed in range(4)])
    empty_docs = documents(spark, [])
    assert (
        sample_by_importance(docs, ImportanceModel.fit(docs, empty_docs), 50)
        .filter("rank > 0")
        .count()
        == 2
    )
    assert sample_by_importance(
        empty_docs, ImportanceModel.fit(empty_docs, docs), 50
    ).isEmpty()


@pytest.mark.parametrize("k", [1, 37, 150, 300])
def test_select_kth_key_handles_nulls_and_ties(spark, make, k):
    rng = random.Random(k)
    keys = [
        (rng.choice([None, 5, 5, *range(9)]), rng.choice("abc")) for _ in range(300)
    ]
    actual = (
        spark.range(1)
        .select(
            select_kth_key(
                make("a int, b string", *zip(*keys)), ["a", "b"], k, pivots=5
            )
        )
        .first()[0]
    )
    assert (
        tuple(actual)
        == sorted(keys, key=lambda key: (-1 if key[0] is None else key[0], key[1]))[
            k - 1
        ]
    )


@pytest.mark.parametrize("k", [0, 4])
def test_select_kth_key_rejects_out_of_range_k(make, k):
    with pytest.raises(ValueError, match="between 1 and"):
        select_kth_key(make("a int", [3, 1, 2]), ["a"], k)


def test_rank_top_k_ranks_exactly_k_rows_with_ties_at_cutoff(make, as_if_large):
    ranked = rank_top_k(pin(make("a int", [7] * 50 + [1, 9])), ["a"], 4, "id")
    assert collect_column(ranked, "rank") == [2, 3, 4, *[None] * 47, 1, None]
