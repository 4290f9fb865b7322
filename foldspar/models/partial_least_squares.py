"""Partial least squares (PLS): regression on the directions of correlated inputs that covary most with the labels.

The kernel algorithm (Dayal and MacGregor, 1997) needs only the co-moments of inputs and labels, so a single pass over
the data gives the fit for every number of components and its exact error on every fold.
"""

from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from foldspar.models.learners import Designs, LeastSquares, iter_training_sets
from foldspar.models.validation import FOLD
from foldspar.operators.materialize import create_small_dataframe
from foldspar.operators.matrices import sum_batches
from foldspar.operators.moments import RANK_TOLERANCE, Moments, moments_by, pool_moments

_CURVE_SCHEMA = "fold int, components int, train_rmse double, valid_rmse double, mean_valid_rmse double, is_best boolean"


def component_path(
    moments: Moments, num_features: int, num_components: int
) -> Iterator[np.ndarray]:
    """Yield the PLS coefficients for 1 to ``num_components`` components, fitted on standardised columns.

    The first ``num_features`` columns are features and the rest are labels. Each result has one row per label, with
    the intercept first. The coefficients stop changing once no covariance is left to explain.
    """
    scale = np.where(moments.std > 0, moments.std, 1.0)
    feature_cov, residual_cov = np.hsplit(
        (moments.scatter / np.outer(scale, scale))[:num_features] / moments.n,
        [num_features],
    )
    deflation = np.eye(num_features)
    weights = np.zeros_like(residual_cov)
    for _ in range(num_components):
        directions, singular_values, _ = np.linalg.svd(
            residual_cov, full_matrices=False
        )
        rotation = deflation @ directions[:, 0]
        variance = rotation @ feature_cov @ rotation
        if min(variance, singular_values[0]) > RANK_TOLERANCE:
            covariances = feature_cov @ rotation
            y_loadings = rotation @ residual_cov / variance
            deflation -= np.outer(rotation, covariances / variance)
            residual_cov -= np.outer(covariances, y_loadings)
            weights += np.outer(rotation, y_loadings)
        slopes = weights * scale[num_features:] / scale[:num_features, None]
        yield np.column_stack(
            [
                moments.mean[num_features:] - moments.mean[:num_features] @ slopes,
                slopes.T,
            ]
        )


@dataclass(frozen=True, kw_only=True)
class PartialLeastSquares(LeastSquares):
    """PLS regression. Equivalent to ordinary least squares when ``components`` equals the number of inputs."""

    components: int = 2

    def __post_init__(self) -> None:
        if self.components < 1 or self.ridge:
            raise ValueError("expected at least one component, and no ridge")

    def train(
        self, examples: DataFrame, designs: Designs
    ) -> dict[Hashable, np.ndarray]:
        def compute_moments(batch: pa.RecordBatch) -> dict[Hashable, Moments]:
            return {
                key: Moments.of(np.hstack([x, y]))
                for key, x, y in iter_training_sets(batch, designs)
            }

        models = {}
        for key, moments in sum_batches(examples, compute_moments, Moments).items():
            *_, models[key] = component_path(
                moments, len(designs[key].features()), self.components
            )
        return models


def _rmse(moments: Moments, coefficients: np.ndarray) -> float:
    """Compute the RMSE across all labels from the moments of the data."""
    residual_weights = np.hstack([-coefficients[:, 1:], np.eye(len(coefficients))])
    variances = (
        np.maximum(
            (residual_weights @ moments.scatter * residual_weights).sum(axis=1), 0
        )
        / moments.n
    )
    return float(
        np.sqrt(
            np.mean(
                variances + (residual_weights @ moments.mean - coefficients[:, 0]) ** 2
            )
        )
    )


def component_curve(
    df: DataFrame,
    features_col: str,
    num_features: int,
    labels: Column | str,
    max_components: int,
) -> DataFrame:
    """Return ``train_rmse``, ``valid_rmse`` and ``mean_valid_rmse`` per ``fold`` and number of ``components``.

    ``features_col`` is an array column of length ``num_features``. ``is_best`` marks the fewest components with the
    lowest mean validation RMSE. Rows with a null feature or label are dropped, and rows with a null fold are always
    used for training.
    """
    fold_moments = moments_by(df, [features_col, labels], FOLD)
    errors = {}
    for fold in sorted(fold_moments.keys() - {None}):
        if train_moments := pool_moments(fold_moments, [fold]):
            path = component_path(train_moments, num_features, max_components)
            errors[fold] = [
                (_rmse(train_moments, model), _rmse(fold_moments[fold], model))
                for model in path
            ]
    mean_valid_rmse = np.mean(list(errors.values()), axis=0)[:, 1] if errors else None
    records = [
        (
            fold,
            i + 1,
            *rmse_pair,
            mean_valid_rmse[i],
            bool(i == mean_valid_rmse.argmin()),
        )
        for fold, fold_errors in errors.items()
        for i, rmse_pair in enumerate(fold_errors)
    ]
    return create_small_dataframe(df.sparkSession, records, _CURVE_SCHEMA)
