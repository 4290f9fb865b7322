import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldspar.llm import bloom
from foldspar.llm.exact_dedup import drop_exact_duplicates
from foldspar.llm.line_dedup import drop_repeated_lines
from foldspar.llm.near_dedup import drop_near_duplicates
from foldspar.operators.materialize import pin
from foldspar.session import map_concurrently
from tests.llm.corpus import documents
from tests.support import settings

NUM_FILES = 8


@pytest.fixture(scope="module")
def rows(spark):
    return pin(
        spark.range(0, 20_000, 1, NUM_FILES).selectExpr(
            "nullif(id, 7) AS k", "id AS _metadata", "1 AS _file"
        )
    )


@pytest.fixture(scope="module")
def table(spark):
    return pin(spark.range(0, 20_000, 50).selectExpr("nullif(id, 0) AS k"))


@pytest.mark.parametrize("shuffled", [False, True], ids=["files", "computed"])
def test_separates_unmatched_rows_when_keys_exceed_filter_capacity(
    rows, table, monkeypatch, shuffled
):
    monkeypatch.setattr(bloom, "MAX_FILTER_KEYS", 150)
    splits = bloom.split_by_match(
        rows.repartition(NUM_FILES) if shuffled else rows, table, ["k"]
    )
    candidates, unmatched = (df.collect() for df in splits)
    assert Counter(candidates + unmatched) == Counter(rows.collect())
    assert {row.k for row in table.collect()} <= {row.k for row in candidates} and len(
        candidates
    ) < 700


def test_file_batches_read_each_file_once(rows, table, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_KEYS", 150)
    assert [
        batch.rdd.getNumPartitions()
        for batch, _ in bloom._file_batches_with_filters(rows, table, ["k"])
    ] == [3, 3, 2]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [("k < 2500", 2499), ("k < 0", 0)],
    ids=["crowded", "empty"],
)
def test_file_with_too_many_matches_is_not_filtered(
    rows, table, monkeypatch, condition, expected
):
    monkeypatch.setattr(bloom, "MAX_FILTER_KEYS", 10)
    exploded_df = rows.filter(condition).select(F.explode(F.array("k")).alias("k"))
    assert bloom.bloom_prefilter(exploded_df, table, ["k"]).count() == expected


def test_deduplication_is_unchanged_with_multiple_filters(spark, monkeypatch):
    rng = random.Random(0)
    bodies = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(40)
    ]
    texts = [
        *bodies,
        *bodies[:12],
        *(f"{body}\na shared footer" for body in bodies[12:24]),
        None,
        "",
    ]
    docs = pin(documents(spark, texts).repartition(4))

    def run_dedup_operators():
        operators = [drop_exact_duplicates, drop_near_duplicates, drop_repeated_lines]
        return map_concurrently(
            spark, lambda operator: Counter(operator(docs).collect()), operators
        )

    expected = run_dedup_operators()
    monkeypatch.setattr(bloom, "MAX_FILTER_KEYS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_dedup_operators() == expected
