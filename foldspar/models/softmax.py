"""L2-regularised multinomial logistic regression using Newton's method.

The loss, gradient and Hessian are sums over rows, so each step takes one pass for any number of models.
It converges in a few steps where gradient methods need around a hundred passes.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

MAX_STEPS = 100


def contrasts(num_classes: int) -> np.ndarray:
    """Return an orthonormal basis, as columns, for the class scores that sum to zero.

    Adding a constant to all scores leaves the probabilities unchanged, so ``num_classes - 1`` coordinates are
    enough. An orthonormal basis also preserves the sum of squared weights.
    """
    return np.linalg.qr(np.eye(num_classes)[:, :-1] - 1 / num_classes)[0]


def class_probabilities(scores: np.ndarray) -> np.ndarray:
    """Apply softmax to scores of shape (classes, examples)."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


class _SparseDesign(NamedTuple):
    """A design matrix of ``width`` columns: the ``dense`` ones, indexed by (column, row), then one-hot indicators.

    ``places`` holds the column index of the active indicator for each (categorical feature, row), or ``width`` if
    none is active.
    """

    dense: np.ndarray
    places: Sequence[np.ndarray]
    width: int

    def times(self, vectors: np.ndarray) -> np.ndarray:
        scores = vectors[:, : len(self.dense)] @ self.dense
        for indices in self.places:
            scores += np.c_[vectors, np.zeros(len(vectors))].take(indices, axis=1)
        return scores

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Multiply each row of ``values`` by the design matrix."""
        sums = np.zeros((len(values), self.width + 1))
        sums[:, : len(self.dense)] = values @ self.dense.T
        for indices, (total, weights) in product(
            self.places, zip(sums, values, strict=True)
        ):
            total += np.bincount(indices, weights, len(total))
        return sums[:, :-1]

    def gram(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix."""
        size = self.width + 1
        upper = np.zeros((size, size))
        for first, second in combinations_with_replacement(self.places, 2):
            np.add.at(upper.ravel(), first * size + second, weights)
        gram = (upper + np.triu(upper, 1).T)[:-1, :-1]
        gram[: len(self.dense)] = self.sums(self.dense * weights)
        gram[len(self.dense) :, : len(self.dense)] = gram[
            : len(self.dense), len(self.dense) :
        ].T
        return gram


@dataclass(frozen=True)
class Curvature:
    """Loss, gradient and Hessian summed over ``n`` rows, at parameters of shape (classes - 1, 1 + features)."""

    n: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        params: np.ndarray,
        indicators: Sequence[np.ndarray] = (),
    ) -> "Curvature":
        """Evaluate the log loss. ``indicators`` follow the dense features, in :meth:`Design.indicators` format."""
        (num_contrasts, width), n = params.shape, len(features)
        x = _SparseDesign(
            np.vstack([np.ones(n), features.T]),
            [indices + 1 for indices in indicators],
            width,
        )
        basis = contrasts(num_contrasts + 1)
        probabilities = class_probabilities(x.times(basis @ params))
        expected = basis.T @ probabilities
        hessian = np.empty((num_contrasts, width, num_contrasts, width))
        for a, b in combinations_with_replacement(range(num_contrasts), 2):
            covariance = (basis[:, a] * basis[:, b]) @ probabilities - expected[
                a
            ] * expected[b]
            hessian[a, :, b] = hessian[b, :, a] = x.gram(covariance)
        loss = -np.log(
            np.maximum(probabilities[labels, np.arange(n)], np.finfo(float).tiny)
        ).sum()
        gradient = x.sums(expected - basis.T.take(labels, axis=1))
        return cls(
            n,
            loss,
            gradient.ravel(),
            hessian.reshape(num_contrasts * width, num_contrasts * width),
        )

    @classmethod
    def of_squared_hinge(
        cls, features: np.ndarray, labels: np.ndarray, params: np.ndarray
    ) -> "Curvature":
        """Evaluate the squared hinge loss of a linear SVM, whose margin is the difference of the two class scores."""
        (neg,), (pos,) = contrasts(2)
        signed = np.vstack([np.ones(len(features)), features.T]) * np.where(
            labels, pos - neg, neg - pos
        )
        slack = np.maximum(1 - params[0] @ signed, 0)
        support = signed[:, slack > 0]
        return cls(
            len(features), slack @ slack, -2 * signed @ slack, 2 * support @ support.T
        )

    def __add__(self, other: "Curvature") -> "Curvature":
        return Curvature(
            self.n + other.n,
            self.loss + other.loss,
            self.gradient + other.gradient,
            self.hessian + other.hessian,
        )


def minimise(
    evaluate: Callable[[dict[Hashable, np.ndarray]], Mapping[Hashable, Curvature]],
    shapes: Mapping[Hashable, tuple[int, int]],
    penalty: float,
    tolerance: float,
    initial_params: Mapping[Hashable, np.ndarray] | None = None,
) -> dict[Hashable, np.ndarray]:
    """Minimise summed loss + ``penalty`` / 2 * squared weights for several models at once.

    ``shapes`` gives each model's number of classes and features. A model has converged when a step's expected
    improvement is below ``tolerance`` per row; that step is still applied. Each result has one row per class,
    with the unpenalised intercept first. ``initial_params`` optionally provides a warm start instead of zeros.
    """
    pending = {
        key: np.zeros((num_classes - 1, num_features + 1))
        for key, (num_classes, num_features) in shapes.items()
    } | (initial_params or {})
    accepted: dict[Hashable, tuple[float, np.ndarray]] = {}
    converged = {}
    for _ in range(MAX_STEPS):
        if not pending:
            return converged
        for key, curvature in evaluate(pending).items():
            params = pending.pop(key)
            ridge = np.tile([0.0] + [penalty] * (params.shape[1] - 1), len(params))
            objective = curvature.loss + ridge @ params.ravel() ** 2 / 2
            if (
                key in accepted
                and objective > accepted[key][0] + tolerance * curvature.n
            ):
                pending[key] = (params + accepted[key][1]) / 2
                continue
            accepted[key] = objective, params
            gradient = curvature.gradient + ridge * params.ravel()
            # Slight damping keeps the Hessian invertible when a class or feature is absent from the data.
            step = np.linalg.solve(
                curvature.hessian + np.diag(ridge + 1e-12 * curvature.n), gradient
            )
            updated_params = params - step.reshape(params.shape)
            if gradient @ step / 2 < tolerance * curvature.n:
                converged[key] = contrasts(len(params) + 1) @ updated_params
            else:
                pending[key] = updated_params
    raise RuntimeError(f"the fit did not settle within {MAX_STEPS} steps")
