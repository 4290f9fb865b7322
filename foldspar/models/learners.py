"""Supervised learning stages. When fitted ``by`` a low-cardinality column, they train one model per group.

These learners reduce the rows to fixed-size aggregates, so all models share each pass over the
data. During fitting, the group column may be an array of all the groups a row belongs to, so that the
row is sent to Python only once. :mod:`foldspar.models.mllib` adds trees and the other MLlib estimators
behind the same interface.
"""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldspar.models.inputs import Design, Inputs
from foldspar.models.softmax import Curvature, class_probabilities, minimise
from foldspar.operators.materialize import create_small_dataframe
from foldspar.operators.matrices import (
    from_matrix,
    group_row_indices,
    sum_batches,
    to_matrix,
)
from foldspar.operators.moments import Moments, pool_moments
from foldspar.operators.stages import Fitted, Stage, State

Designs = Mapping[Hashable, Design]

# Use large batches: allocating and merging a Hessian over many indicators costs more than processing a few thousand rows.
_SPARSE_BATCH_ROWS = 40_000


class Progress(NamedTuple):
    """A callback event for the ``start`` or ``end`` of a split's training, or for a completed ``round``."""

    event: str
    split: Hashable
    round_no: int | None = None


Callback = Callable[[Progress], None]


def group_key_column(by: list[str]) -> Column:
    """Return the group key column that assigns each row to a model, or a constant if ``by`` is empty."""
    if len(by) > 1:
        raise ValueError("a learner is fitted by at most one column")
    return F.col(by[0]) if by else F.lit(0)


def map_design(
    inputs: Inputs,
    designs: Designs,
    group_col: Column,
    func: Callable[[Hashable, np.ndarray], np.ndarray],
) -> Column:
    """Apply ``func`` to each group's design matrix and return an array column, null for groups without a design."""

    @F.arrow_udf("array<double>")
    def transform_batch(keys: pa.Array, columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(columns)
        group_indices = []
        group_results = []
        for key, indices in group_row_indices(keys):
            has_design = key in designs
            result = (
                func(key, designs[key].matrix(batch.take(indices)))
                if has_design
                else np.full((len(indices), 1), np.nan)
            )
            group_indices.append(indices)
            group_results.append(from_matrix(result))
        return pa.concat_arrays(group_results).take(
            np.argsort(np.concatenate(group_indices))
        )

    return transform_batch(group_col, F.struct(*inputs.columns()))


def explode_groups(examples: DataFrame) -> DataFrame:
    """Explode ``_group`` into one row per group if it is an array column."""
    is_array = isinstance(examples.schema["_group"].dataType, ArrayType)
    return examples.withColumn("_group", F.explode("_group")) if is_array else examples


def iter_training_sets(
    batch: pa.RecordBatch, designs: Designs
) -> Iterator[tuple[Hashable, np.ndarray, np.ndarray]]:
    """Yield the key, design matrix and labels of each group in the batch that has a design."""
    for key, indices in group_row_indices(batch["_group"]):
        if key in designs:
            group_batch = batch.take(indices)
            yield key, designs[key].matrix(group_batch), to_matrix(
                group_batch["_label"]
            )


def _iter_sparse_training_sets(
    batch: pa.RecordBatch, inputs: Inputs, designs: Designs
) -> Iterator[tuple]:
    """Like :func:`iter_training_sets`, but move categorical indicators from the matrix to a fourth item if possible."""
    if inputs.vectors or inputs.interactions:
        yield from (
            (*training_set, ()) for training_set in iter_training_sets(batch, designs)
        )
        return
    encoded = {
        name: batch[name].dictionary_encode(null_encoding="encode")
        for name in inputs.categorical
    }
    labels = to_matrix(batch["_label"])
    for key, indices in group_row_indices(batch["_group"]):
        if key in designs:
            yield key, designs[key].numbers(batch, indices), labels[indices], designs[
                key
            ].indicators(encoded, indices)


@dataclass(frozen=True, kw_only=True)
class Learner(Stage):
    """Base class for learners. ``label`` is a SQL expression; rows with a null label are excluded from training.

    For classifiers, the label is a zero-based class index and the output is an array of class probabilities.
    """

    inputs: Inputs
    label: str
    output: str = "prediction"

    @property
    def watches_held_out(self) -> bool:
        """Whether cross-validation must also pass each split's held-out rows for evaluation during training."""
        return False

    def fit(
        self, rows: DataFrame, by: Sequence[str] = (), callback: Callback | None = None
    ) -> Fitted:
        return Fitted(self, self.learn(rows, list(by), callback), list(by))

    def learn(
        self, rows: DataFrame, by: list[str], callback: Callback | None = None
    ) -> State:
        examples = self.examples(rows, by)
        callback = callback or (lambda _: None)
        designs = self.inputs.fit(explode_groups(self.teaching(examples)), "_group")
        for key in designs:
            callback(Progress("start", key))
        models = self.train_reporting(examples, designs, callback) if designs else {}
        return {"designs": designs, "models": models, **self.describe(examples)}

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        models, predict = state["models"], self.predict
        result = map_design(
            self.inputs,
            state["designs"],
            group_key_column(by),
            lambda key, matrix: predict(models[key], matrix),
        )
        return rows.withColumn(
            self.output, result[0] if state.get("scalar") else result
        )

    def lineage(self) -> dict[str, list[str]]:
        return {
            self.output: [
                *self.inputs.numeric,
                *self.inputs.categorical,
                *self.inputs.vectors,
            ]
        }

    def examples(
        self, rows: DataFrame, by: list[str], *extra_cols: Column
    ) -> DataFrame:
        """Select ``_group``, ``_label``, the inputs and ``extra_cols``, dropping rows with a null label."""
        base_cols = [
            group_key_column(by).alias("_group"),
            F.expr(self.label).alias("_label"),
        ]
        return rows.select(*base_cols, *self.inputs.columns(), *extra_cols).filter(
            "_label IS NOT NULL"
        )

    def teaching(self, examples: DataFrame) -> DataFrame:
        """Return the training examples. Subclasses may exclude rows reserved for early stopping."""
        return examples

    def train_reporting(
        self, examples: DataFrame, designs: Designs, callback: Callback
    ) -> dict[Hashable, Any]:
        """Run :meth:`train` and report progress. Learners that train in rounds override this method instead."""
        models = self.train(examples, designs)
        for key in models:
            callback(Progress("end", key))
        return models

    def describe(self, examples: DataFrame) -> State:
        """Return additional fitted state. Setting ``scalar`` unwraps the single-element prediction array."""
        return {}

    def train(self, examples: DataFrame, designs: Designs) -> dict[Hashable, Any]:
        """Fit one model per ``_group`` value to predict ``_label``."""
        raise NotImplementedError

    @staticmethod
    def predict(model: Any, matrix: np.ndarray) -> np.ndarray:
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class LinearLearner(Learner):
    """A learner whose model is a coefficient matrix with one row per output and the intercept in the first column."""

    def coefficients(self, spark: SparkSession, state: State) -> DataFrame:
        """Return every model's coefficients. They apply to the inputs after scaling by the design."""
        records = [
            (key, output, feature, source, float(weight))
            for key, model in state["models"].items()
            for output, weights in enumerate(model)
            for (feature, source), weight in zip(
                [("intercept", None), *state["designs"][key].features()],
                weights,
                strict=False,
            )
        ]
        return create_small_dataframe(
            spark,
            records,
            "split int, output int, feature string, source string, weight double",
        )

    def importances(self, spark: SparkSession, state: State) -> DataFrame:
        """Return the root mean square of the coefficients for each model and input column."""
        weights = self.coefficients(spark, state).filter("source IS NOT NULL")
        return weights.groupBy("split", F.col("source").alias("feature")).agg(
            F.expr("sqrt(avg(weight * weight)) AS importance")
        )


@dataclass(frozen=True, kw_only=True)
class LeastSquares(LinearLearner):
    """Linear or ridge regression in one pass. Each element of an array label is fitted as a separate output."""

    ridge: float = 0.0

    def describe(self, examples: DataFrame) -> State:
        return {"scalar": not isinstance(examples.schema["_label"].dataType, ArrayType)}

    def train(
        self, examples: DataFrame, designs: Designs
    ) -> dict[Hashable, np.ndarray]:
        def compute_moments(batch: pa.RecordBatch) -> dict[Hashable, Moments]:
            return {
                (key, x.shape[1]): Moments.of(np.hstack([x, y]))
                for key, x, y in iter_training_sets(batch, designs)
            }

        models = {}
        for (key, num_features), moments in sum_batches(
            examples, compute_moments, Moments
        ).items():
            fit = moments.least_squares(
                range(num_features),
                list(range(num_features, len(moments.mean))),
                self.ridge,
            )
            models[key] = np.column_stack([fit.intercept, fit.weights.T])
        return models

    @staticmethod
    def predict(model: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return model[:, 0] + matrix @ model[:, 1:].T


@dataclass(frozen=True, kw_only=True)
class Logistic(LinearLearner):
    """Multinomial logistic regression with L2 regularisation.

    Minimises the summed log loss plus ``penalty`` / 2 times the squared weights of all classes. With two
    classes, the log-odds weights are the difference between the two rows, so their effective penalty is halved.
    """

    classes: int = 2
    penalty: float = 1.0
    tolerance: float = 1e-3

    def train(
        self, examples: DataFrame, designs: Designs
    ) -> dict[Hashable, np.ndarray]:
        def evaluate(weights: dict[Hashable, np.ndarray]) -> dict[Hashable, Curvature]:
            inputs = self.inputs
            active_designs = {key: designs[key] for key in weights}

            def compute_curvature(batch: pa.RecordBatch) -> dict[Hashable, Curvature]:
                groups = _iter_sparse_training_sets(batch, inputs, active_designs)
                return {
                    key: Curvature.of(x, y[:, 0].astype(int), weights[key], indicators)
                    for key, x, y, indicators in groups
                }

            return sum_batches(
                examples,
                compute_curvature,
                Curvature,
                _SPARSE_BATCH_ROWS if inputs.categorical else None,
            )

        shapes = {
            key: (self.classes, len(design.features()))
            for key, design in designs.items()
        }
        return minimise(evaluate, shapes, self.penalty, self.tolerance)

    @staticmethod
    def predict(model: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return class_probabilities(model[:, :1] + model[:, 1:] @ matrix.T).T


def fit_gaussian_model(
    moments: Mapping[int, Moments], num_classes: int, covariance: str, shrinkage: float
) -> dict[str, np.ndarray]:
    """Estimate class priors, means and covariance matrices from per-class moments."""
    pooled = pool_moments(moments)
    shared_cov = sum(m.scatter for m in moments.values()) / pooled.n
    estimators = {
        "shared": lambda m: shared_cov,
        "class": lambda m: m.scatter / m.n,
        "diagonal": lambda m: np.diag(m.std**2),
    }
    class_moments = [moments.get(label, pooled) for label in range(num_classes)]
    return {
        "shares": np.array(
            [
                moments[label].n / pooled.n if label in moments else 0.0
                for label in range(num_classes)
            ]
        ),
        "means": np.array([m.mean for m in class_moments]),
        "covariances": np.array(
            [
                estimators[covariance](m) + shrinkage * np.eye(len(shared_cov))
                for m in class_moments
            ]
        ),
    }


@dataclass(frozen=True, kw_only=True)
class GaussianClassifier(Learner):
    """A classifier that fits one Gaussian distribution per class in a single pass.

    Set ``covariance`` to ``shared`` for linear discriminant analysis, ``class`` for quadratic discriminant
    analysis, or ``diagonal`` for naive Bayes. ``shrinkage`` is added to every variance.
    """

    classes: int = 2
    covariance: str = "shared"
    shrinkage: float = 0.01

    def train(self, examples: DataFrame, designs: Designs) -> dict[Hashable, dict]:
        def compute_moments(batch: pa.RecordBatch) -> dict[Hashable, Moments]:
            groups = iter_training_sets(batch, designs)
            return {
                (key, int(label)): Moments.of(x[y[:, 0] == label])
                for key, x, y in groups
                for label in np.unique(y)
            }

        moments: dict[Hashable, dict[int, Moments]] = {key: {} for key in designs}
        for (key, label), class_moments in sum_batches(
            examples, compute_moments, Moments
        ).items():
            moments[key][label] = class_moments
        return {
            key: fit_gaussian_model(
                moments[key], self.classes, self.covariance, self.shrinkage
            )
            for key in designs
        }

    @staticmethod
    def predict(model: dict[str, np.ndarray], matrix: np.ndarray) -> np.ndarray:
        scores = np.full((len(model["shares"]), len(matrix)), -np.inf)
        for label in np.flatnonzero(model["shares"]):
            cholesky_factor = np.linalg.cholesky(model["covariances"][label])
            whitened = (matrix - model["means"][label]) @ np.linalg.inv(
                cholesky_factor
            ).T
            log_coefficient = (
                np.log(model["shares"][label]) - np.log(np.diag(cholesky_factor)).sum()
            )
            scores[label] = (
                log_coefficient - np.einsum("ij,ij->i", whitened, whitened) / 2
            )
        return class_probabilities(scores).T
