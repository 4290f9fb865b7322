"""Tests for edge cases where a statistic is undefined or error-prone."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from foldspar.operators import aggregates, association, metrics, profile
from foldspar.operators.moments import Moments, group_least_squares
from tests import brute_force
from tests.support import to_pandas


def test_correlations_of_constant_collinear_and_all_null_columns(make):
    df = make(
        "a double, b double, c double, d double",
        [1, 2, 4],
        [0.1] * 3,
        [-0.3, -0.6, -1.2],
        [None] * 3,
    )
    actual = {
        (row.column_a, row.column_b): row[2:]
        for row in association.correlations(df, list("abcd")).collect()
    }
    assert actual["a", "b"] == (3, None, None, None, None)
    assert actual["a", "c"] == (3, -1, 0, -1, 0)
    assert actual["a", "d"] == (0, None, None, None, None)


def test_chi_square_of_degenerate_tables(make):
    df = make(
        "a string, b string, c string, d string",
        list("xxxyyy"),
        list("pppqqq"),
        ["k"] * 6,
        [None] * 6,
    )
    actual = {
        (row.column_a, row.column_b): row[2:]
        for row in association.chi_square_tests(df, list("abcd")).collect()
    }
    assert actual["a", "b"] == (
        6,
        1,
        approx(8 / 3),
        approx(brute_force.chi_square_p_value(8 / 3, 1)),
    )
    assert actual["a", "c"] == (6, 0, 0, 1)
    assert actual["a", "d"] == (0, None, None, None)


def test_rank_tests_require_two_groups_and_two_distinct_values(make):
    df = make(
        "one string, two string, v double, flat double",
        ["k"] * 4,
        list("aabb"),
        [1, 2, 2, 3],
        [5] * 4,
    )
    kruskal = {
        row[:2]: row.h_stat
        for row in association.kruskal_tests(
            df, ["one", "two"], ["v", "flat"]
        ).collect()
    }
    assert kruskal == {
        ("one", "v"): None,
        ("one", "flat"): None,
        ("two", "v"): approx(1.5),
        ("two", "flat"): None,
    }
    mann_whitney = association.mann_whitney_tests(
        df, {"b": F.expr("two = 'b'"), "never": F.lit(False)}, ["v", "flat"]
    )
    actual = {
        row[:2]: (row.u_stat, row.p_value is None) for row in mann_whitney.collect()
    }
    assert actual == {
        ("b", "v"): (3.5, False),
        ("b", "flat"): (2, True),
        ("never", "v"): (0, True),
        ("never", "flat"): (0, True),
    }


def test_strata_are_tested_independently(make, as_if_large):
    rng = np.random.default_rng(6)
    df = make(
        "g string, a double, b double, c string",
        ["x", None] * 40,
        *rng.integers(0, 9, (2, 80)),
        rng.choice(list("pqr"), 80),
    )
    for run_test in (
        lambda input_df, by: association.correlations(input_df, ["a", "b"], by),
        lambda input_df, by: association.kruskal_tests(input_df, ["c"], ["a"], by),
        lambda input_df, by: association.chi_square_tests(input_df, ["a", "c"], by),
    ):
        assert list(run_test(df, ["g"]).where("g IS NULL").drop("g").first()) == approx(
            list(run_test(df.where("g IS NULL"), []).first())
        )


def test_binary_report_with_single_class_and_confident_misclassification(make):
    report = metrics.binary_report(
        make("p double, y int", [0, 0.5, 1, None], [1, 1, 1, 0]), "p", "y"
    ).first()
    assert list(report) == [
        1,
        0,
        2,
        0,
        approx(1 / 3),
        0,
        approx(-(np.log(1e-15) + np.log(0.5)) / 3),
        None,
    ]


def test_trimmed_rmse_is_null_when_all_residuals_are_trimmed(make):
    assert metrics.trimmed_rmse(make("r double", [1, 2]), "r").first()[0] is None
    assert metrics.trimmed_rmse(make("r double", [-3, -3, 9]), "r").first()[0] == 3


def test_counts_and_modes_handle_nulls_and_ties(make):
    df = make("g string, v string", list("aaaab"), ["y", "x", None, None, None])
    assert list(aggregates.group_modes(df, "v", ["g"]).first()) == ["a", "x", 2, 0.5]
    counts = aggregates.value_counts(df, ["v"]).collect()
    assert {row.v: row.share for row in counts} == {"x": 0.2, "y": 0.2, None: 0.6}
    assert aggregates.keep_most_frequent(df, ["v"]).count() == 3
    assert aggregates.keep_most_frequent(df, ["v"], k=2).count() == 5
    assert {row[0]: row.nulls for row in profile.null_counts(df).collect()} == {
        "id": 0,
        "g": 0,
        "v": 3,
    }


def test_crosstab_distinguishes_category_from_margin_with_same_label(make):
    table = to_pandas(
        aggregates.crosstab(
            make("a string, b int", ["All", "x", "x"], [1, 2, 2]), "a", "b"
        ),
        "level",
        "a",
        "b",
    )
    assert table.n["cell"].to_dict() == {
        ("All", "1"): 1,
        ("All", "2"): 0,
        ("x", "1"): 0,
        ("x", "2"): 2,
    }
    assert table.n["total", "All", "All"] == 3


@given(st.integers(1, 49))
def test_moments_merge_without_losing_precision(split_index):
    matrix = np.column_stack(
        [1e9 + np.random.default_rng(split_index).normal(size=50), np.full(50, 0.1)]
    )
    merged = Moments.of(matrix[:split_index]) + Moments.of(matrix[split_index:])
    assert merged.std.tolist() == [approx(matrix[:, 0].std()), 0]


def test_per_group_regressions_with_three_features(make):
    x = np.random.default_rng(7).normal(size=(4, 40))
    x[2, 20:] = x[0, 20:] - x[1, 20:]
    df = make(
        "g string, a double, b double, c double, y double",
        ["fine"] * 20 + ["collinear"] * 20,
        *x,
    )
    actual = {
        row.g: row for row in group_least_squares(df, list("abc"), "y", ["g"]).collect()
    }
    assert [actual["fine"].intercept, *actual["fine"].weights] == approx(
        brute_force.least_squares(x[:3, :20].T, x[3, :20])
    )
    assert list(actual["collinear"]) == ["collinear", 20, None, None, None]


@pytest.fixture
def redundant(make):
    a, b, noise, other = np.random.default_rng(8).normal(size=(4, 60))
    return make(
        "a double, b double, flat double, other double, total double, y double",
        a,
        b,
        [0.1] * 60,
        other,
        a + b,
        2 * a - b + noise / 50,
    )
