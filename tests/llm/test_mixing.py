from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldspar.llm.mixing import plan_mix, repeating_weights
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_pandas


def test_thresholds_match_hash_order_selection_and_samples_are_nested_across_budgets(
    spark, as_if_large
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(least(id % 7, 2)) AS source", "1 + id % 50 AS size"
    )
    mix = plan_mix(docs, {"0": 3, "1": 1, "2": 1}, [0.2, 1.0], size=F.col("size"))
    hashed_docs = docs.withColumn(
        "draw", F.expr("shiftrightunsigned(xxhash64(0, string(doc_id)), 4)")
    )
    small, large = (
        to_pandas(mix.count_copies(hashed_docs, budget), "draw")
        for budget in mix.budgets
    )
    assert (small.copies <= large.copies).all() and large.copies.max() == 3
    for _, group in [*small.groupby("source"), *large.groupby("source")]:
        epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
        n_extra = np.abs(np.r_[0, group["size"].cumsum()] - remainder).argmin()
        assert group.copies.tolist() == [epochs + 1] * n_extra + [epochs] * (
            len(group) - n_extra
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = documents(
        spark,
        ["w", "w " * 9, "w " * 45, "w " * 45, None],
        ["a", "b", "c", None, "empty"],
    )
    mix = plan_mix(docs, {"a": 5, "b": 2, "c": 1, None: 1, "empty": 1})
    targets = {row.source: row.target for row in mix.thresholds.collect()}
    assert targets == pytest.approx({"a": 3, "b": 27, "c": 35, None: 35, "empty": 0})


def test_weights_repeat_in_code_point_order_with_null_last(spark):
    docs = documents(spark, [""] * 7, [None, "😀", "～", "b", "a10", "a2", "Z"])
    weights = dict(repeating_weights(docs, [1, 2, 3]).collect())
    assert weights == {"Z": 1, "a10": 2, "a2": 3, "b": 1, "～": 2, "😀": 3, None: 1}


def test_take_repeats_rows_unchanged_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark,
        ["a", "a", "b", "w " * 50],
        [None, None, None, "other"],
        ids=[1, 1, None, 2],
    )
    docs = with_conflicting_columns(docs)
    mix = plan_mix(docs, {None: 1})
    assert mix.take(docs).columns == docs.columns
    assert Counter(mix.take(docs.repartition(3)).collect()) == Counter(
        docs.where("source IS NULL").collect() * 3
    )
    with pytest.raises(ValueError, match="budgets"):
        mix.take(docs, 0.5)
