"""Tests for ranks, quantiles and time series, using small range partitions (slabs) sized for eight tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldspar.operators import ordering, ranks, series
from foldspar.operators.ordering import (
    Ordering,
    group_sum,
    last_non_null,
    next_non_null,
    running_sum,
)
from tests.support import assert_same_values, to_pandas

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def data():
    """Build four groups: a hot key with a null run spanning several slabs, a null key, a single row and all nulls."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": ["hot"] * 700 + [None] * 150 + ["one"] + ["void"] * 9})
    pdf["t"] = np.cumsum(rng.integers(1, 3, len(pdf)))
    pdf["v"] = np.where(
        rng.random(len(pdf)) < 0.2, np.nan, rng.integers(0, 40, len(pdf)) / 4
    )
    pdf.loc[[*range(3), *range(150, 480), *range(851, 860)], "v"] = np.nan
    pdf.loc[520:600, "v"] = 0.1
    return pdf.rename_axis("id")


@pytest.fixture
def rows(spark, data, monkeypatch):
    monkeypatch.setattr(ordering, "_MIN_BLOCK_ROWS", 50)
    monkeypatch.setattr(ordering, "_BLOCK_TO_REACH", 1)
    return spark.createDataFrame(
        data.reset_index().sample(frac=1, random_state=0)
    ).replace(float("nan"), None)


@pytest.fixture(params=[True, False], ids=["split", "whole"])
def timeline(request):
    return Ordering(["t"], ["g"], request.param)


@pytest.fixture
def values(data):
    return data.groupby("g", dropna=False).v


def test_row_numbering(rows, timeline, values):
    assert_same_values(timeline.number(rows, "n"), n=values.cumcount() + 1)


def test_scans_carry_state_across_partitions(rows, timeline, values, data):
    scans = {
        "sum": running_sum("v"),
        "total": group_sum("v"),
        "last": last_non_null("v"),
        "next": next_non_null("v"),
    }
    assert_same_values(
        timeline.scan(rows, scans),
        sum=values.cumsum().groupby(data.g, dropna=False).ffill(),
        total=values.transform("sum", min_count=1),
        last=values.ffill(),
        next=values.bfill(),
    )


def test_global_ordering_without_group_keys(rows, data):
    global_order = Ordering(["t"])
    actual = global_order.scan(
        global_order.number(rows, "n"), {"sum": running_sum("t")}
    )
    assert_same_values(actual, n=data.index + 1, sum=data.t.cumsum())


def test_splits_only_when_a_group_exceeds_row_limit(rows, monkeypatch):
    assert not Ordering(["t"], ["g"]).sized_for(rows).split
    monkeypatch.setattr(ordering, "MAX_UNSPLIT_ROWS", 699)
    assert Ordering(["t"], ["g"]).sized_for(rows).split


def test_average_ranks(rows, timeline, values):
    assert_same_values(
        ranks.with_average_rank(rows, "v", "rank", ["g"], timeline.split),
        rank=values.rank(),
    )


def test_quantiles_match_numpy(rows, data):
    probabilities = [0, 0.018, 1 / 3, 0.5, 0.975, 1]
    counts = ranks.distribution(rows, "v", ["g"])
    array_quantiles = dict(
        ranks.quantile_arrays(counts, "v", probabilities, ["g"]).collect()
    )
    scalar_quantiles = dict(
        counts.groupBy("g")
        .agg(F.array(*[ranks.quantile("v", p) for p in probabilities]))
        .collect()
    )
    assert array_quantiles.keys() == {"hot", None, "one"}
    for group, actual in array_quantiles.items():
        assert (
            actual
            == scalar_quantiles[group]
            == approx(np.nanquantile(data.v[data.g.isin([group])], probabilities))
        )


def test_exact_quantiles_handle_small_and_all_null_inputs(make):
    grid = [step / 300 for step in range(301)]
    assert ranks.exact_quantiles(make("v int", [5, 1, 2]), "v", grid) == approx(
        np.quantile([1, 2, 5], grid)
    )
    assert ranks.exact_quantiles(make("v int", [None]), "v", grid) == []


def test_history_adds_lags_and_trailing_means(rows, timeline, values, data):
    trailing_means = [
        data.v[data.g.isin([g]) & data.t.between(t - 9, t - 1)].mean()
        for g, t in zip(data.g, data.t, strict=True)
    ]
    actual = series.with_history(rows, timeline, ["v"], lags=[1, 6], spans=[9])
    assert_same_values(
        actual,
        v_lag_1=values.shift(1),
        v_lag_6=values.shift(6),
        v_mean_9=trailing_means,
    )


def test_interpolation(rows, timeline, values):
    assert_same_values(
        series.interpolate(rows, timeline, "v", "filled", "n"),
        filled=values.transform(pd.Series.interpolate),
    )


def test_centred_rolling_moments(rows, timeline, values):
    def apply_rolling(statistic):
        return values.transform(
            lambda v: v.rolling(20, min_periods=0, center=True).apply(statistic)
        )

    actual = series.with_rolling_moments(rows, timeline, "v", before=10, after=9)
    assert_same_values(
        actual,
        window_n=apply_rolling(pd.Series.count),
        window_mean=apply_rolling(pd.Series.mean),
        window_std=apply_rolling(pd.Series.std),
    )


def test_trailing_rolling_mean_excludes_current_row(rows, timeline, values):
    expected = values.transform(
        lambda v: v.rolling(5, min_periods=1, closed="left").mean()
    )
    assert_same_values(
        series.with_rolling_moments(rows, timeline, "v", before=5, after=-1),
        window_mean=expected,
    )


def test_trend_and_seasonality(rows, timeline, data):
    hot_series = data[data.g == "hot"].dropna().set_index("t").v
    means = hot_series.rolling(12).mean().dropna()
    pairs = pd.concat(
        [hot_series, hot_series.set_axis(hot_series.index + 12)], axis=1
    ).dropna()
    actual = to_pandas(series.trend_and_seasonality(rows, timeline, "v", 12), "g")
    expected = [
        len(means),
        np.corrcoef(means, means.index)[0, 1],
        len(pairs),
        pairs.rank().corr().iloc[0, 1],
    ]
    assert actual.loc["hot"].tolist() == approx(expected)
    assert actual.loc["one"].fillna(-1).tolist() == [0, -1, 0, -1]


def test_unsplit_ordering_scales_partitions_with_row_count_in_one_shuffle(
    rows, data, monkeypatch
):
    monkeypatch.setattr(ordering, "_ROWS_PER_TASK", 80)
    sized_order = Ordering(["t"], ["g"]).sized_for(rows)
    actual = sized_order.scan(sized_order.number(rows, "n"), {"sum": running_sum("n")})
    assert actual._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert actual.rdd.getNumPartitions() == len(data) // 80
