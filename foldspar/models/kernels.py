"""Kernel support vector classifier with calibrated probabilities that scales linearly with the row count.

The kernel is approximated by Nyström features (Williams and Seeger, 2001): each row's whitened kernel values against a
fixed number of landmark rows. The approximation is exact once the landmarks span the kernel's feature space, e.g. 100
landmarks for a quadratic kernel on a few inputs. Newton's method then minimises a smoothed hinge loss over all rows
with progressively less smoothing, and Platt scaling converts margins to probabilities (Platt, 1999).
"""

import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.models.learners import Designs, Learner
from foldspar.models.softmax import Curvature, contrasts, minimise
from foldspar.operators.materialize import create_small_dataframe, spread
from foldspar.operators.matrices import Arrays, Blocks, membership_mask
from foldspar.operators.splits import DEFAULT_SEED
from foldspar.operators.stages import State
from foldspar.sources.saved import Saveable

# Hinge loss smoothing widths for successive warm-started fits.
SMOOTHING_SCHEDULE = (1.0, 0.2, 0.04, 0.01)

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are treated as numerical noise.
_RANK_TOLERANCE = 1e-11

# Maps (scores, labels) to the per-row loss and its first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Kernel(Saveable):
    """Base class for kernels that depend on the inner product and norms of two rows."""

    def of(
        self, inner_products: np.ndarray, sq_norm_sums: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Evaluate the kernel from pairwise inner products, pairwise sums of squared norms and the feature count."""
        raise NotImplementedError

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.of(
            left @ right.T,
            np.add.outer((left**2).sum(axis=1), (right**2).sum(axis=1)),
            left.shape[1],
        )

    def with_itself(self, rows: np.ndarray) -> np.ndarray:
        sq_norms = (rows**2).sum(axis=1)
        return self.of(sq_norms, 2 * sq_norms, rows.shape[1])

    def monomials(
        self, landmarks: np.ndarray
    ) -> dict[tuple[int, ...], np.ndarray] | None:
        """Return the kernel's monomial coefficients per landmark, or None if there is no compact expansion."""
        return None


@dataclass(frozen=True)
class Polynomial(Kernel):
    """Polynomial kernel: ``(offset + gamma * <x, y>) ** degree``. ``gamma`` defaults to ``1 / n_features``."""

    degree: int = 2
    offset: float = 1.0
    gamma: float | None = None

    def of(
        self, inner_products: np.ndarray, sq_norm_sums: np.ndarray, n_features: int
    ) -> np.ndarray:
        return (
            self.offset + (self.gamma or 1 / n_features) * inner_products
        ) ** self.degree

    def monomials(
        self, landmarks: np.ndarray
    ) -> dict[tuple[int, ...], np.ndarray] | None:
        (n_landmarks, n_features), degree = landmarks.shape, int(self.degree)
        if (
            degree != self.degree
            or degree < 0
            or math.comb(n_features + degree, degree) > n_landmarks
        ):
            return None
        factors = np.c_[
            (self.gamma or 1 / n_features) * landmarks,
            np.full(n_landmarks, self.offset),
        ]
        coefs = {}
        for term in combinations_with_replacement(range(n_features + 1), degree):
            multinomial_coef = math.factorial(degree) / math.prod(
                map(math.factorial, Counter(term).values())
            )
            coefs[tuple(i for i in term if i < n_features)] = (
                multinomial_coef * factors[:, list(term)].prod(axis=1)
            )
        return coefs


@dataclass(frozen=True)
class Radial(Kernel):
    """RBF kernel: ``exp(-gamma * ||x - y|| ** 2)``. ``gamma`` defaults to ``1 / n_features``."""

    gamma: float | None = None

    def of(
        self, inner_products: np.ndarray, sq_norm_sums: np.ndarray, n_features: int
    ) -> np.ndarray:
        return np.exp(
            -(self.gamma or 1 / n_features)
            * np.maximum(sq_norm_sums - 2 * inner_products, 0)
        )


KERNELS = {"polynomial": Polynomial, "radial": Radial}


@dataclass(frozen=True)
class Nystroem(Saveable):
    """Feature map whose inner products approximate a kernel. They are exact when either row is a landmark."""

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray

    def __post_init__(self) -> None:
        """Cache the monomial terms and their projection onto the features if the kernel has a compact expansion."""
        coefs = self.kernel.monomials(self.landmarks)
        object.__setattr__(
            self,
            "_expanded",
            coefs and (list(coefs), np.array(list(coefs.values())) @ self.whitening),
        )

    @classmethod
    def on(cls, kernel: Kernel, landmarks: np.ndarray) -> "Nystroem":
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.between(landmarks, landmarks))
        above_tolerance = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
        return cls(
            kernel,
            landmarks,
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance]),
        )

    def features(self, matrix: np.ndarray) -> np.ndarray:
        if self._expanded is None:
            return self.kernel.between(matrix, self.landmarks) @ self.whitening
        (terms, projection), columns = self._expanded, np.ascontiguousarray(matrix.T)
        products = np.ones((len(terms), len(matrix)))
        for product, term in zip(products, terms, strict=True):
            for i in term:
                product *= columns[i]
        return (projection.T @ products).T


@dataclass(frozen=True)
class Landmarks:
    """Bottom-k sample of distinct rows by hash. The result is independent of merge order."""

    hashes: np.ndarray
    rows: np.ndarray
    size: int

    @classmethod
    def of(cls, hashes: np.ndarray, rows: np.ndarray, size: int) -> "Landmarks":
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(unique_hashes[:size], rows[first_indices[:size]], size)

    def __add__(self, other: "Landmarks") -> "Landmarks":
        return self.of(
            np.r_[self.hashes, other.hashes],
            np.vstack([self.rows, other.rows]),
            self.size,
        )


def smoothed_hinge(smoothing: float) -> Loss:
    """Return a hyperbolic approximation that exceeds the hinge loss by at most ``smoothing / 2``."""

    def loss(
        scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signs = 2 * labels - 1
        slack = 1 - signs * scores
        root = np.hypot(slack, smoothing)
        return (
            (slack + root) / 2,
            -signs * (1 + slack / root) / 2,
            (smoothing / root) ** 2 / root / 2,
        )

    return loss


def _expit(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def _smoothed_log_loss(n_negative: int, n_positive: int) -> Loss:
    """Return the log loss with Platt's label smoothing, which keeps the slope finite for separable classes."""

    def loss(
        scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        targets = np.where(labels, 1 - 1 / (n_positive + 2), 1 / (n_negative + 2))
        probs = _expit(scores)
        return (
            np.logaddexp(0, scores) - targets * scores,
            probs - targets,
            probs * (1 - probs),
        )

    return loss


def _training_sets(
    block: Arrays, slots: Mapping[int, object]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for slot in slots:
        mask = block["members"][slot]
        yield slot, block["matrices"][slot].compress(mask, axis=0), block[
            "labels"
        ].compress(mask)


def _fit_linear(
    blocks: Blocks,
    feature_maps: Mapping[int, Nystroem],
    losses: Mapping[int, Loss],
    penalty: float,
    initial_weights: Mapping[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Fit each model's intercept and weights by minimising its loss plus ``penalty / 2 * ||weights|| ** 2``."""

    def evaluate(trial_weights: dict[int, np.ndarray]) -> dict[int, Curvature]:
        def aggregate_block(block: Arrays) -> dict[int, Curvature]:
            sums = {}
            for slot, matrix, labels in _training_sets(block, trial_weights):
                x = np.vstack(
                    [np.ones(len(matrix)), feature_maps[slot].features(matrix).T]
                )
                row_losses, row_gradients, row_hessians = losses[slot](
                    trial_weights[slot][0] @ x, labels
                )
                gradient = x @ row_gradients
                x *= np.sqrt(row_hessians)
                sums[slot] = Curvature(len(labels), row_losses.sum(), gradient, x @ x.T)
            return sums

        return blocks.sum(aggregate_block, Curvature)

    shapes = {slot: (2, len(w0) - 1) for slot, w0 in initial_weights.items()}
    solutions = minimise(
        evaluate,
        shapes,
        penalty,
        1e-6,
        {slot: w0[None] for slot, w0 in initial_weights.items()},
    )
    return {slot: contrasts(2)[:, 0] @ solution for slot, solution in solutions.items()}


@dataclass(frozen=True, kw_only=True)
class KernelClassifier(Learner):
    """Kernel SVM that minimises ``cost * sum(hinge loss) + ||weights|| ** 2 / 2`` with an unpenalised intercept.

    Labels must be 0 or 1. The output is the array ``[margin, P(label = 1)]``, where a positive margin predicts 1. It
    is null if a class is missing from the model's training data. Training uses every row; ``landmarks`` only limits
    the number of features.
    """

    kernel: Kernel = Radial()
    cost: float = 1.0
    landmarks: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.cost <= 0 or self.landmarks < 1:
            raise ValueError("cost and landmarks must be positive")

    def train(
        self, train_df: DataFrame, designs: Designs
    ) -> dict[Hashable, dict | None]:
        def to_arrays(batch: pa.RecordBatch) -> Arrays:
            return {
                "matrices": np.array(
                    [design.matrix(batch) for design in designs.values()]
                ),
                "members": membership_mask(batch["_group"], list(designs)),
                "labels": batch["_label"].cast(pa.int64()).to_numpy(),
                "hashes": batch["_hash"].to_numpy(),
            }

        hashed_df = spread(train_df).withColumn(
            "_hash", F.xxhash64(F.lit(self.seed), *self.lineage()[self.output])
        )
        with Blocks(hashed_df, to_arrays) as blocks:
            models = self._fit(blocks, self._feature_maps(blocks))
        return {key: models.get(slot) for slot, key in enumerate(designs)}

    @staticmethod
    def predict(model: dict | None, matrix: np.ndarray) -> np.ndarray:
        if model is None:
            return np.full((len(matrix), 2), np.nan)
        margins = model["intercept"] + model["expansion"].features(matrix)
        return np.hstack([margins, _expit(model["offset"] + model["slope"] * margins)])

    @staticmethod
    def summary(spark: SparkSession, state: State) -> DataFrame:
        """Return each model's feature count, relative error in the kernel matrix trace and calibration parameters."""
        fields = ["features", "kernel_error", "slope", "offset"]
        records = [
            (key, *map(model.get, fields))
            for key, model in state["models"].items()
            if model
        ]
        return create_small_dataframe(
            spark,
            records,
            "split int, features int, kernel_error double, slope double, offset double",
        )

    def _feature_maps(self, blocks: Blocks) -> dict[int, Nystroem]:
        size = self.landmarks

        def sample_landmarks(block: Arrays) -> dict[int, Landmarks]:
            per_model = enumerate(zip(block["matrices"], block["members"], strict=True))
            return {
                slot: Landmarks.of(block["hashes"][mask], matrix[mask], size)
                for slot, (matrix, mask) in per_model
            }

        return {
            slot: Nystroem.on(self.kernel, sample.rows)
            for slot, sample in blocks.sum(sample_landmarks, Landmarks).items()
        }

    def _fit(
        self, blocks: Blocks, feature_maps: Mapping[int, Nystroem]
    ) -> dict[int, dict]:
        def compute_stats(block: Arrays) -> dict[int, np.ndarray]:
            """Return each model's class counts and the traces of its approximate and exact kernel matrices."""
            sums = {}
            for slot, matrix, labels in _training_sets(block, feature_maps):
                traces = (feature_maps[slot].features(matrix) ** 2).sum(), feature_maps[
                    slot
                ].kernel.with_itself(matrix).sum()
                sums[slot] = np.r_[np.bincount(labels, minlength=2), traces]
            return sums

        stats = {
            slot: sums
            for slot, sums in blocks.sum(compute_stats).items()
            if sums[:2].all()
        }
        weights = {
            slot: np.zeros(1 + feature_maps[slot].whitening.shape[1]) for slot in stats
        }
        for smoothing in SMOOTHING_SCHEDULE:
            weights = _fit_linear(
                blocks,
                feature_maps,
                dict.fromkeys(stats, smoothed_hinge(smoothing)),
                1 / self.cost,
                weights,
            )

        # Multiplying the whitening matrix by the weights leaves a single feature: the margin minus the intercept.
        expansions = {
            slot: Nystroem(
                self.kernel,
                feature_maps[slot].landmarks,
                feature_maps[slot].whitening @ coefs[1:, None],
            )
            for slot, coefs in weights.items()
        }
        losses = {slot: _smoothed_log_loss(*sums[:2]) for slot, sums in stats.items()}
        calibrations = _fit_linear(
            blocks, expansions, losses, 0.0, {slot: np.zeros(2) for slot in stats}
        )
        return {
            slot: {
                "expansion": expansions[slot],
                "intercept": weights[slot][0],
                "slope": slope,
                "offset": offset - slope * weights[slot][0],
                "features": len(weights[slot]) - 1,
                "kernel_error": (
                    max(1 - stats[slot][2] / stats[slot][3], 0.0)
                    if stats[slot][3]
                    else 0.0
                ),
            }
            for slot, (offset, slope) in calibrations.items()
        }
