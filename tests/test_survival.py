import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from foldspar.operators import dominance, survival
from tests.support import collect_column, to_pandas


@pytest.fixture(scope="module")
def patients():
    """Build survival data with about a third of times and risks tied, and two groups with no comparable pairs."""
    rng, n = np.random.default_rng(2), 900
    pdf = pd.DataFrame(
        {
            "g": rng.choice(np.array(["a", "b", None]), n, p=[0.7, 0.2, 0.1]),
            "time": np.where(rng.random(n) < 1 / 3, 5.0, rng.integers(0, 60, n)),
            "event": rng.integers(0, 2, n),
            "risk": np.where(rng.random(n) < 1 / 3, 0.5, rng.normal(size=n).round(1)),
        }
    )
    pdf.loc[:4, ["g", "event"]] = "censored", 0
    pdf.loc[5:9, ["g", "time", "event"]] = "same time", 1.0, 1
    return pdf


@pytest.fixture(params=[10**6, 130], ids=["one slab", "many slabs"])
def slab_size(request, monkeypatch):
    monkeypatch.setattr(dominance, "MAX_SLAB_ROWS", request.param)


def compare_risk_pairs(group):
    """Return a mask of comparable pairs and the matrix of risk differences (first minus second)."""
    time, event, risk = (group[name].to_numpy() for name in ("time", "event", "risk"))
    return (event[:, None] == 1) & (time[:, None] < time), risk[:, None] - risk


def test_concordance_matches_brute_force(spark, patients, slab_size):
    actual = {
        row.g: row
        for row in survival.concordance(
            spark.createDataFrame(patients), "time", "event", "risk", ["g"]
        ).collect()
    }
    assert (
        len(actual) == 5
        and actual["censored"].c_index is actual["same time"].c_index is None
    )
    for group_key, row in actual.items():
        comparable, risk_diff = compare_risk_pairs(
            patients[patients.g.isin([group_key])]
        )
        assert (row.pairs, row.concordant, row.tied) == (
            comparable.sum(),
            (risk_diff[comparable] > 0).sum(),
            (risk_diff[comparable] == 0).sum(),
        )


def test_ranking_loss_matches_brute_force(spark, patients, slab_size):
    comparable, risk_diff = compare_risk_pairs(patients)
    row_losses = (np.maximum(0, 1 - risk_diff) * comparable).sum(axis=1) / np.maximum(
        comparable.sum(axis=1), 1
    )
    actual = survival.margin_ranking_loss(
        spark.createDataFrame(patients), "time", "event", "risk"
    ).first()
    assert list(actual) == [
        patients.event.sum(),
        comparable.sum(),
        approx(row_losses[patients.event == 1].mean()),
    ]


@given(st.integers(1, 70).flatmap(lambda n: st.permutations(range(n))))
def test_dominance_sums_within_slab_match_brute_force(permutation):
    rank = np.array(permutation)
    weights = np.arange(len(permutation), dtype=float)[:, None]
    expected = np.tril(rank[:, None] > rank) @ weights
    assert np.array_equal(dominance._sum_earlier_and_lower(rank, weights), expected)


def test_survival_curves_match_hand_computed_values(make, as_if_large):
    df = make("time double, event int", [1, 2, 2, 2, 3, 4, None], [1, 1, 1, 0, 0, 1, 1])
    actual = to_pandas(survival.with_survival_targets(df, "time", "event"), "id").iloc[
        [0, 3, 4, 5]
    ]
    assert actual.at_risk.tolist() == [6, 5, 2, 1]
    assert actual.survival.tolist() == approx([5 / 6, 1 / 2, 1 / 2, 0])
    assert actual.neg_hazard.tolist() == approx(-np.cumsum([1 / 6, 2 / 5, 0, 1]))


def test_rows_censored_before_horizon_have_null_label(make):
    df = make("time double, event int", [1, 1, 2, 2, 3], [1, 0, 1, 0, 0])
    assert collect_column(
        df.withColumn("y", survival.event_before_horizon("time", "event", 2.0)), "y"
    ) == [1, None, 0, 0, 0]
    assert survival.event_horizons(df.where("event = 0"), "time", "event", [50]) == {}


def test_slab_count_is_not_capped_by_core_count(spark, monkeypatch):
    pinned_dfs = []
    original_pin = dominance.pin
    num_slabs = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        dominance,
        "pin",
        lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
    )
    monkeypatch.setattr(dominance, "MIN_SLAB_ROWS", 64 * num_slabs)
    points_df = spark.range(64 * num_slabs * num_slabs).selectExpr(
        "double(id) AS x", "double(id % 2) AS y", "1D AS n"
    )
    queries_df = spark.sql("SELECT -1D AS x, 1D AS y, false AS inclusive")
    assert (
        dominance.sum_dominance_weights(points_df, queries_df, ["n"]).collect()[0].n
        == 32 * num_slabs * num_slabs
    )
    assert pinned_dfs[0].select("_x_slab").distinct().count() == num_slabs


@pytest.fixture
def first_slabs(monkeypatch):
    """Simulate one core with no minimum slab size, and return a function that counts the x-axis slabs."""
    pinned_dfs, original_pin = [], dominance.pin
    monkeypatch.setattr(
        dominance,
        "pin",
        lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
    )
    monkeypatch.setattr(dominance, "MIN_SLAB_ROWS", 1)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    return lambda: pinned_dfs[0].select("_x_slab").distinct().count()


def test_concordance_is_exact_with_more_slabs_than_cores(spark, first_slabs):
    df = spark.range(200).selectExpr("id AS time", "1 AS event", "-id AS risk")
    [actual] = survival.concordance(df, "time", "event", "risk").collect()
    assert tuple(actual) == (19_900, 19_900, 0, 1) and first_slabs() == 3


def test_ranking_loss_is_exact_with_more_slabs_than_cores(spark, first_slabs):
    df = spark.range(200).selectExpr("id AS time", "1 AS event", "id AS risk")
    [actual] = survival.margin_ranking_loss(df, "time", "event", "risk").collect()
    expected_loss = (
        sum(1 + (num_later_rows + 1) / 2 for num_later_rows in range(1, 200)) / 200
    )
    assert tuple(actual) == approx((200, 19_900, expected_loss)) and first_slabs() == 3


@pytest.fixture
def largest_slabs(monkeypatch):
    """Set the target slab size to 500 rows, and return a function that gives the largest slab size per axis."""
    pinned_dfs, original_pin = [], dominance.pin
    monkeypatch.setattr(
        dominance,
        "pin",
        lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
    )
    monkeypatch.setattr(dominance, "MAX_SLAB_ROWS", 500)
    return lambda: [
        to_pandas(pinned_dfs[1])[slab_col].value_counts().max()
        for slab_col in ("_x_slab", "_y_slab")
    ]


def test_concordance_distributes_tied_event_times_across_slabs(spark, largest_slabs):
    df = spark.range(2000).selectExpr(
        "if(id < 1500, 1, 2) AS time", "int(id < 1500) AS event", "id % 1500 AS risk"
    )
    [actual] = survival.concordance(df, "time", "event", "risk").collect()
    assert actual[:3] == (750_000, sum(1499 - risk for risk in range(500)), 500)
    assert max(largest_slabs()) < 750


def test_ranking_loss_distributes_tied_event_times_across_slabs(spark, largest_slabs):
    df = spark.range(2000).selectExpr(
        "if(id < 1500, 1, 2) AS time", "int(id < 1500) AS event", "sin(id) AS risk"
    )
    comparable, risk_diff = compare_risk_pairs(to_pandas(df))
    [actual] = survival.margin_ranking_loss(df, "time", "event", "risk").collect()
    assert tuple(actual) == (
        1500,
        750_000,
        approx(np.maximum(0, 1 - risk_diff)[comparable].mean()),
    )
    assert max(largest_slabs()) < 750
