from collections import Counter

import pytest

from foldspar.llm import rows as helpers
from foldspar.operators.joins import lookup


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_lookup_and_shuffles_few_unmatched_rows(
    spark, as_if_large, monkeypatch, how
):
    df = spark.range(20_000).selectExpr("nullif(id, 7) AS k")
    lookup_df = spark.range(0, 20_000, 50).selectExpr("nullif(id, 0) AS k", "id AS v")
    shuffled_counts = []
    monkeypatch.setattr(
        helpers,
        "lookup",
        lambda left, *args: shuffled_counts.append(left.count()) or lookup(left, *args),
    )
    actual = helpers.sparse_lookup(df, lookup_df, ["k"], how).collect()
    assert Counter(actual) == Counter(lookup(df, lookup_df, ["k"], how).collect())
    assert 400 <= shuffled_counts[0] < 700
