import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldspar.functions import (
    distributions,
    numeric,
    polynomial,
    statistics,
    text,
    vectors,
)
from tests import brute_force
from tests.support import collect_column


@pytest.fixture
def evaluate(make):
    """Return a function that evaluates an expression over column ``v`` and collects the results."""
    return lambda expression, values, dtype="double": collect_column(
        make(f"v {dtype}", values).withColumn("v", expression), "v"
    )


def test_clip_keeps_nulls_and_ignores_missing_bounds(evaluate):
    assert evaluate(numeric.clip("v", 0, 10), [-1, 5, 11, None]) == [0, 5, 10, None]
    assert evaluate(numeric.clip("v", high=10), [-1, 11]) == [-1, 10]
    assert evaluate(numeric.rescale("v", 5, 15), [0, 10, 99]) == [0, 0.5, 1]


def test_rounds_half_to_even_without_negative_zero(evaluate):
    assert list(map(str, evaluate(numeric.round_even("v"), [0.5, 1.5, 2.5, -0.3]))) == [
        "0.0",
        "2.0",
        "2.0",
        "0.0",
    ]


def test_logit_is_inverted_by_expit_and_null_outside_its_domain(evaluate):
    assert evaluate(numeric.expit(numeric.logit("v")), [0.2, 0, 1, 2, None]) == [
        approx(0.2),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("count", [0, 1, 5, 32, 33, 64, 299])
def test_bin_index_matches_searchsorted(make, count):
    edges = [float(edge // 2) for edge in range(count)]
    values = np.arange(-1, 151, 0.5)
    bins = [numeric.bin_index("v", edges, closed) for closed in ("right", "left")]
    bins.append(numeric.bin_index("v", numeric.constant(edges, "array<double>")))
    actual = collect_column(
        make("v double", [*values, None]).withColumn("bins", F.array(*bins)), "bins"
    )
    expected = np.transpose(
        [np.searchsorted(edges, values, side) for side in ("left", "right", "left")]
    )
    assert actual == [*expected.tolist(), [None] * 3]


def test_aggregates_of_constant_column_are_exact_or_null(make):
    df = make("a double, b double", [0.1] * 30, range(30)).repartition(7)
    stats_df = df.agg(
        statistics.sample_std("a"),
        statistics.correlation("a", "b"),
        statistics.r_squared("a", "b"),
    )
    assert list(stats_df.first()) == [0.0, None, None]
    assert df.agg(statistics.correlation("b", F.col("b") * -0.3)).first()[0] == -1.0


def test_error_metrics(make):
    df = make("y double, p double", [1, 3, 0, 8], [2, 1, 0, None])
    metrics = (
        statistics.rmse,
        statistics.rmsle,
        statistics.mape,
        statistics.r_squared,
        statistics.accuracy,
    )
    expected = [
        math.sqrt(5 / 3),
        brute_force.rmse(np.log1p([1, 3, 0]), np.log1p([2, 1, 0])),
        5 / 6,
        1 - 15 / 14,
        1 / 3,
    ]
    assert list(df.agg(*[metric("y", "p") for metric in metrics]).first()) == approx(
        expected
    )


def test_tail_probabilities_match_tabulated_values(evaluate):
    assert evaluate(distributions.normal_p_value("v"), [1.959964, -1, 40, None]) == [
        approx(0.05),
        1,
        0,
        None,
    ]
    assert evaluate(distributions.chi_square_p_value("v", F.lit(3)), [7.814728, 0]) == [
        approx(0.05),
        1,
    ]
    assert evaluate(
        distributions.f_p_value("v", F.lit(2), F.lit(10)), [4.102821, 0]
    ) == [approx(0.05), 1]
    assert evaluate(
        distributions.correlation_p_value("v", F.lit(12)), [0.575983, -1, None]
    ) == [approx(0.05), 0, None]
    assert evaluate(distributions.poisson_cdf("v", F.lit(2.0)), [-1, 1.5]) == [
        0,
        approx(3 * math.exp(-2)),
    ]


def test_tail_probabilities_are_accurate_for_a_trillion_rows(evaluate):
    n = 10**12
    actual = evaluate(
        distributions.correlation_p_value("v", F.lit(n)), [1.959964 / math.sqrt(n)]
    )
    assert actual == [approx(0.05, rel=0.01)]


def test_parse_digits(evaluate):
    texts = [
        "$12,600",
        "85,160 mi.",
        "0",
        "-3",
        "2147483648",
        "12\n",
        " 7",
        "",
        "٣",
        None,
    ]
    assert evaluate(text.parse_digits("v", [" mi.", "$", ","]), texts, "string") == [
        12600,
        85160,
        0,
        *[None] * 7,
    ]


def test_text_helpers(evaluate):
    assert evaluate(text.clean_name("v"), [" Home\ttown x\t"], "string") == [
        "Home_town_x"
    ]
    assert evaluate(text.extract_numbers("v"), ["10-6 hours", "none"], "string") == [
        [10, 6],
        [],
    ]
    assert evaluate(
        text.encode_yes_no("v"), ["YES", "No", "Not done", " yes", None], "string"
    ) == [1, -1, 0, 0, 0]
    assert evaluate(text.cross_key(["v", F.lit(1)]), ["a", None], "string") == [
        "a__1",
        None,
    ]
    assert evaluate(text.cross_key(["v", F.lit(1)], null_as="?"), [None], "string") == [
        "?__1"
    ]


def test_code_labels_split_only_at_markers(evaluate):
    (actual,) = evaluate(
        text.parse_code_labels("v"),
        ["see: 1 - early - open 3 – Rule No. 12/b x9 - y"],
        "string",
    )
    assert list(map(tuple, actual)) == [
        (1, "early - open"),
        (3, "Rule No. 12/b x9 - y"),
    ]


def test_row_statistics_match_pandas(evaluate):
    pdf = pd.DataFrame([[3, 1, 3, 0.5], [2, 2, 2, 2], [-1, 0, 9, 0]])
    arrays = [*pdf.to_numpy().tolist(), None]
    assert evaluate(vectors.vector_ranks("v"), arrays, "array<double>") == [
        *pdf.rank(axis=1).to_numpy().tolist(),
        None,
    ]
    assert evaluate(vectors.vector_std("v"), arrays, "array<double>") == approx(
        [*pdf.std(axis=1), None]
    )
    assert evaluate(vectors.vector_skewness("v"), arrays, "array<double>") == approx(
        [*pdf.skew(axis=1), None]
    )
    assert evaluate(vectors.vector_spearman("v", "v"), arrays, "array<double>") == [
        1,
        None,
        1,
        None,
    ]
    assert evaluate(vectors.argmax("v"), arrays, "array<double>") == [0, 0, 2, None]


def test_top_labels_breaks_ties_by_lowest_index(evaluate):
    top = vectors.top_labels("v", ["z", "y", "x"], 2)
    assert evaluate(top, [[0.2, 0.4, 0.4], [0, 0, 0], None], "array<double>") == [
        ["y", "x"],
        ["z", "y"],
        None,
    ]
    assert evaluate(
        vectors.reciprocal_rank(top, F.lit("x")),
        [[0.2, 0.4, 0.4], [1, 0, 0]],
        "array<double>",
    ) == [0.5, 0]
    assert evaluate(vectors.softmax("v"), [[1000, 1000]], "array<double>") == [
        [0.5, 0.5]
    ]


def test_generated_feature_names_are_unique():
    columns = list("abcdef")
    builders = (
        polynomial.ratios,
        polynomial.product_ratios,
        polynomial.ratio_products,
        polynomial.root_ratios,
    )
    families = [
        polynomial.product_terms(columns, 2),
        polynomial.product_terms(columns, 3),
        *(make(columns) for make in builders),
    ]
    assert list(map(len, families)) == [21, 56, 30, 90, 90, 36]
    assert len({name for family in families for name in family}) == sum(
        map(len, families)
    )
