import numpy as np
import pytest
from pytest import approx

from foldspar.models.inputs import Inputs
from foldspar.models.partial_least_squares import (
    PartialLeastSquares,
    component_curve,
    component_path,
)
from foldspar.operators.moments import Moments
from tests.support import collect_column, to_pandas

RNG = np.random.default_rng(0)
LATENT_FACTORS = RNG.normal(size=(240, 2))
X = LATENT_FACTORS @ RNG.normal(size=(2, 6)) * [1, 10, 100, 1, 1, 1] + RNG.normal(
    7, 0.3, (240, 6)
)
Y = LATENT_FACTORS @ RNG.normal(size=(2, 3)) + RNG.normal(0, 0.5, (240, 3))


def reference_pls_predict(
    x: np.ndarray, y: np.ndarray, x_new: np.ndarray, n_components: int
) -> np.ndarray:
    """Predict with textbook PLS, which deflates the data matrices directly after each component."""
    x_new, x = ((matrix - x.mean(axis=0)) / x.std(axis=0) for matrix in (x_new, x))
    residuals, predicted = (y - y.mean(axis=0)) / y.std(axis=0), 0
    for _ in range(n_components):
        x_weights = np.linalg.eigh(x.T @ residuals @ residuals.T @ x)[1][:, -1:]
        scores, new_scores = x @ x_weights, x_new @ x_weights
        x_loadings, y_loadings = (
            scores.T @ matrix / (scores**2).sum() for matrix in (x, residuals)
        )
        x, x_new, residuals = (
            x - scores @ x_loadings,
            x_new - new_scores @ x_loadings,
            residuals - scores @ y_loadings,
        )
        predicted = predicted + new_scores @ y_loadings
    return y.mean(axis=0) + predicted * y.std(axis=0)


@pytest.fixture(scope="module")
def rows(make):
    folds = [None if i % 4 == 3 else i % 4 for i in range(len(X))]
    return make(
        "x array<double>, y array<double>, fold int", X.tolist(), Y.tolist(), folds
    )


@pytest.mark.parametrize(("label", "labels"), [("y", Y), ("y[0]", Y[:, :1])])
def test_fit_from_moments_matches_reference_pls(rows, as_if_large, label, labels):
    learner = PartialLeastSquares(
        inputs=Inputs(vectors=["x"]), label=label, components=3
    )
    actual = np.reshape(
        collect_column(learner.fit(rows).transform(rows), "prediction"), labels.shape
    )
    assert actual == approx(reference_pls_predict(X, labels, X, 3))


def test_matches_least_squares_when_components_exceed_rank():
    x = np.c_[X, X[:, 0], np.ones(len(X))]
    *_, model = component_path(Moments.of(np.c_[x, Y]), x.shape[1], 12)
    assert PartialLeastSquares.predict(model, x) == approx(x @ np.linalg.lstsq(x, Y)[0])


def test_component_curve_matches_refit_per_fold_and_component_count(rows):
    curve = to_pandas(component_curve(rows, "x", 6, "y", 4), "fold", "components")
    assert len(curve) == 3 * 4
    for (fold, n_components), actual in curve.iterrows():
        holdout = np.arange(len(X)) % 4 == fold
        sq_errors = (
            reference_pls_predict(X[~holdout], Y[~holdout], X, n_components) - Y
        ) ** 2
        assert [actual.train_rmse**2, actual.valid_rmse**2] == approx(
            [sq_errors[~holdout].mean(), sq_errors[holdout].mean()]
        )
    best_n_components = curve.groupby("components").valid_rmse.mean().idxmin()
    assert curve[curve.is_best].index.tolist() == [
        (fold, best_n_components) for fold in range(3)
    ]
    assert component_curve(rows.where("fold = 0"), "x", 6, "y", 4).isEmpty()
