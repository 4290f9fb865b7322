import math

import numpy as np
import pytest
from pytest import approx

from foldspar.operators.fitted_samples import Fit, compare_with_fitted_sample
from foldspar.operators.stability import stability_index
from tests.support import LARGE_DATA_SETTINGS, settings, to_pandas

POISSON = Fit("poisson", 400, 6.5, 6.5)
NORMAL = Fit("normal", 400, -20.3, 90.0)


def test_frequencies_of_a_trillion_draws_match_distribution():
    values, counts = POISSON._replace(n=10**12).draw(np.random.default_rng(0))
    expected = [
        math.exp(-6.5) * 6.5**value / math.factorial(value) for value in values.tolist()
    ]
    assert counts.sum() == 10**12 and counts / 10**12 == approx(expected, abs=2e-6)
    assert NORMAL.refitted(*NORMAL._replace(n=10**12).draw(np.random.default_rng(0)))[
        2:
    ] == approx(NORMAL[2:], 1e-4)


@pytest.mark.parametrize("truth", [POISSON, NORMAL], ids=["poisson", "normal"])
def test_bootstrap_is_calibrated_under_null_hypothesis_and_rejects_poor_fit(
    make, truth
):
    rng = np.random.default_rng(1)
    names = [f"c{i}" for i in range(60)]
    samples = (
        rng.poisson(6.5, (60, 400))
        if truth.family == "poisson"
        else rng.normal(-20.3, 9.5, (60, 400))
    )
    df = make(
        ", ".join(f"{name} double" for name in [*names, "lumpy"]),
        *samples / 2,
        np.arange(400) % 2 * 8.0,
    )
    actual = to_pandas(
        compare_with_fitted_sample(
            df, [*names, "lumpy"], truth.family, repeats=39, step=0.5
        )
    )
    pvals = actual.groupby("column_name")[["p_value", "bootstrap_p"]].first()
    assert pvals.loc["lumpy"].tolist() == [0, 1 / 40]
    assert (pvals.bootstrap_p[names] <= 0.1).mean() < 0.2 and pvals.bootstrap_p[
        names
    ].mean() == approx(0.52, abs=0.1)
    assert pvals.p_value[names].mean() > pvals.bootstrap_p[names].mean() + 0.1


def test_ks_statistic_matches_frequencies_and_is_independent_of_partitioning(
    spark, make
):
    counts = np.random.default_rng(2).binomial(12, 0.4, 300)
    df = make("n int, zero int, void int", [*counts, None], [0] * 301, [None] * 301)
    actual = to_pandas(
        compare_with_fitted_sample(df.coalesce(1), ["n", "zero", "void"]), "value"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert actual.equals(
            to_pandas(compare_with_fitted_sample(df.repartition(7), ["n"]), "value")
        )
    assert (
        actual.observed.tolist() == [np.sum(counts == value) for value in actual.index]
        and actual.drawn.sum() == 300
    )
    ks = (actual.observed - actual.drawn).cumsum().abs().max() / 300
    cdf_sum = sum(
        math.exp(-((k * math.pi) ** 2) / (8 * 150 * ks**2)) for k in range(1, 99, 2)
    )
    assert actual[["ks", "p_value"]].iloc[0].tolist() == approx(
        [ks, 1 - math.sqrt(2 * math.pi / 150) / ks * cdf_sum]
    )


def test_stability_index_matches_worked_example(make):
    df = make(
        "src string, x int, g string",
        [*"aaaabb"],
        [1, 2, 3, 4, 2, 2],
        ["p", "p", "p", None, "p", "new"],
    )
    actual = to_pandas(
        stability_index(df, ["x"], ["g"], "src", "a", ["b", "absent"], bins=2),
        "src",
        "column_name",
    )

    def compute_psi(*proportions: tuple[float, float]) -> float:
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    expected = [
        [3, compute_psi((0.75, 0.5), (0.25, 1e-6), (1e-6, 0.5)), 0.5],
        [2, compute_psi((0.5, 1), (0.5, 1e-6)), 0],
    ]
    assert actual.to_numpy() == approx(np.array(expected))
