from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from foldspar.operators import splits
from tests.support import collect_column


def assign_folds_greedily(fold_sizes, group_sizes):
    for group_size in group_sizes:
        fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold] += group_size
        yield fold


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(1, 80),
)
def test_cyclic_fold_assignment_matches_greedy_assignment(
    fold_sizes, group_size, n_groups
):
    expected_sizes = list(fold_sizes)
    expected = list(assign_folds_greedily(expected_sizes, [group_size] * n_groups))
    runs = list(splits._assign_groups_to_folds(fold_sizes, group_size, n_groups))
    for position, fold in enumerate(expected, 1):
        run = [run for run in runs if run["start"] <= position][-1]
        assert run["cycle"][(position - run["start"]) % len(run["cycle"])] == fold
    assert fold_sizes == expected_sizes and len(runs) <= len(fold_sizes)


def test_group_folds_are_balanced_without_splitting_groups(make, as_if_large):
    groups = np.random.default_rng(3).zipf(1.4, 1500) % 200
    group_counts = sorted(
        Counter(groups.tolist()).items(), key=lambda entry: (-entry[1], entry[0])
    )
    fold_sizes = [0] * 4
    expected = dict(
        zip(
            (group for group, _ in group_counts),
            assign_folds_greedily(fold_sizes, [size for _, size in group_counts]),
            strict=True,
        )
    )
    actual = splits.with_group_folds(make("g bigint", groups), "g", 4).collect()
    assert len(actual) == 1500
    assert {(row.g, row.fold, row.fold_size) for row in actual} == {
        (g, fold, fold_sizes[fold]) for g, fold in expected.items()
    }


def test_assignments_depend_on_key_and_seed_only(spark, as_if_large):
    def assign_splits(df, seed):
        stratified_df = splits.with_stratified_folds(df, ["id"], ["stratum"], 3, seed)
        assigned_df = stratified_df.withColumns(
            {
                "plain": splits.random_fold(["id"], 3, seed),
                "held": splits.holdout_flags(["id"], 2, 0.5, seed),
            }
        )
        return assigned_df.orderBy("id").collect()

    df = spark.range(300).selectExpr("id", "nullif(id % 7, 0) AS stratum")
    assert (
        assign_splits(df, 1)
        == assign_splits(df.repartition(5).sortWithinPartitions("stratum"), 1)
        != assign_splits(df, 2)
    )


def test_exact_and_approximate_sample_sizes(spark):
    df = spark.range(1000).selectExpr("id", "id < 100 AS rare")
    sampled_df = splits.with_exact_sample(df, ["id"], 0.1, ["rare"]).filter("sampled")
    assert Counter(row.rare for row in sampled_df.collect()) == {True: 10, False: 90}
    assert splits.with_exact_sample(df, ["id"], 17).filter("sampled").count() == 17
    assert 250 < df.filter(splits.in_sample(["id"], 0.3)).count() < 350


def test_cutoff_fold_holds_out_rows_at_or_after_cutoff(make):
    assert collect_column(
        make("t int", [1, 2, 3]).withColumn("fold", splits.cutoff_fold("t", 2)), "fold"
    ) == [None, 0, 0]
