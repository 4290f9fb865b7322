"""Multivariate imputation by chained equations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import quoted
from foldspar.models.inputs import Design, Inputs
from foldspar.operators.imputers import Impute, typical_values
from foldspar.operators.joins import lookup_all
from foldspar.operators.materialize import pin, release, create_small_dataframe
from foldspar.operators.matrices import sum_batches, to_matrix
from foldspar.operators.moments import Moments
from foldspar.operators.splits import random_fold
from foldspar.operators.stages import (
    Fitted,
    Parallel,
    Stage,
    State,
    output_column_mapping,
)
from foldspar.operators.target_encoding import Smoothed, TargetEncoder
from foldspar.session import map_concurrently
from foldspar.sources.saved import Saveable

_ENCODING_FOLDS = 5

# Prefix for each column's working copy, in which nulls are replaced by the current imputed values.
_FILLED = "_filled_"


@dataclass(frozen=True)
class ImputationStep(Saveable):
    """One step of the chain: a ridge regression that predicts a numeric column or one indicator per class."""

    column: str
    classes: Sequence[str] | None
    inputs: Sequence[int]
    intercept: np.ndarray
    weights: np.ndarray

    def estimate(self, matrix: np.ndarray) -> pa.Array:
        scores = self.intercept + matrix[:, self.inputs] @ self.weights
        return (
            pa.array(scores[:, 0])
            if self.classes is None
            else pa.array(self.classes).take(scores.argmax(axis=1))
        )


def _apply_chain(
    columns: dict[str, pa.Array], design: Design, chain: Sequence[ImputationStep]
) -> list[pa.Array]:
    """Run the chain on a batch, updating its imputed columns in place, and return each step's estimates."""
    estimates = []
    for step in chain:
        observed = columns[step.column]
        estimates.append(step.estimate(design.matrix(columns)).cast(observed.type))
        columns[_FILLED + step.column] = pc.coalesce(observed, estimates[-1])
    return estimates


def _columns_by_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


@dataclass(frozen=True)
class GroupMode(Stage):
    """For each entry of ``keys``, add the mode of a column among the training rows with the same key."""

    keys: Mapping[str, Sequence[str]]
    column: str

    def learn(self, rows: DataFrame, by: list[str]) -> State:
        return {
            out: typical_values(rows, [self.column], [*by, *keys], "mode", out)
            for out, keys in self.keys.items()
        }

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        joined_df = lookup_all(
            rows, [(state[name], [*by, *keys]) for name, keys in self.keys.items()]
        )
        return joined_df.withColumns(
            {name: F.col(name)[self.column] for name in self.keys}
        )


@dataclass(frozen=True)
class ChainedImpute(Stage):
    """Impute with means and modes, then re-estimate each column from the others for ``rounds`` iterations.

    ``numeric`` columns are cast to double. ``categorical`` columns are cast to string and imputed with the most
    likely observed class. ``given`` columns are categorical predictors of any cardinality, whose values stay in
    DataFrames: they are encoded as the per-category mean of each numeric column and mode of each categorical column.

    ``validate`` maps columns to SQL predicates. Matching rows are held out from that column's models and used to
    compute its ``errors`` in the state. Observed values never change; ``<column>_estimate`` holds the last model's
    prediction for every row, and ``<column>_imputed`` flags where it was used. All models are kept, so new rows are
    imputed in the same way without refitting. Fitting each model takes one pass over the data.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    given: Sequence[str]
    row_id: str
    validate: Mapping[str, str] = field(default_factory=dict)
    rounds: int = 2

    handles_groups = False

    def learn(self, rows: DataFrame, by: list[str]) -> State:
        fold = random_fold([self.row_id], _ENCODING_FOLDS)
        folds = {
            f"_fold_{name}": F.when(~F.expr(self.validate.get(name, "false")), fold)
            for name in self._types
        }
        rows = (
            self._typed(rows)
            .withColumns(folds)
            .select(*self._types, *self.given, *folds)
        )
        train_filters = {
            name: F.isnotnull(f"_fold_{name}") & F.isnotnull(name)
            for name in self._types
        }

        def fit_initial_stage(name: str) -> Fitted:
            return self._starting_stage(name).fit(rows.filter(train_filters[name]))

        parts = map_concurrently(rows.sparkSession, fit_initial_stage, self._types)
        initial_imputer = Fitted(
            Parallel([part.stage for part in parts]), {"parts": parts}, []
        )
        initial_df = pin(
            initial_imputer.transform(rows).select(
                *folds, *self._types, *self._inputs.columns()
            )
        )
        design = self._inputs.fit(initial_df.withColumn("_all", F.lit(0)), "_all").get(
            0
        )
        chain = []
        for name in list(self._types) * self.rounds if design else []:
            chain += self._next_link(
                initial_df.filter(train_filters[name]), name, design, chain
            )
        release(initial_df)

        # Drop the fold columns so that the held-out rows are imputed exactly as in apply().
        holdout_flags = {
            f"_checks_{name}": F.isnull(f"_fold_{name}") for name in self._types
        }
        holdout_df = (
            rows.withColumns(holdout_flags)
            .drop(*folds)
            .filter(" OR ".join(map(quoted, holdout_flags)))
        )
        eval_df = initial_imputer.transform(holdout_df).select(
            *holdout_flags, *self._types, *self._inputs.columns()
        )
        return {
            "start": initial_imputer,
            "design": design,
            "chain": chain,
            "errors": self._errors(eval_df, design, chain),
        }

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        design = state["design"]
        chain = state["chain"]
        names = list(self._types)

        @F.arrow_udf(self._typed(rows).select(names).schema.toNullable())
        def estimate(batch: pa.Array) -> pa.Array:
            columns = _columns_by_name(pa.RecordBatch.from_struct_array(batch))
            latest = {name: pa.nulls(len(batch), columns[name].type) for name in names}
            latest |= {
                step.column: values
                for step, values in zip(
                    chain, _apply_chain(columns, design, chain), strict=True
                )
            }
            return pa.StructArray.from_arrays(list(latest.values()), names)

        initial_df = state["start"].transform(self._typed(rows))
        estimated_df = initial_df.withColumn(
            "_result", estimate(F.struct(*names, *self._inputs.columns()))
        )
        estimates = {name: F.col("_result")[name] for name in names}
        extra_columns = {
            f"{name}_imputed": F.isnull(name) & value.isNotNull()
            for name, value in estimates.items()
        }
        extra_columns |= {
            f"{name}_estimate": value for name, value in estimates.items()
        }
        imputed_columns = {
            name: F.coalesce(name, value) for name, value in estimates.items()
        }
        return estimated_df.withColumns(extra_columns | imputed_columns).select(
            *rows.columns, *extra_columns
        )

    def lineage(self) -> dict[str, list[str]]:
        return {name: [*self._types, *self.given] for name in self._types}

    @property
    def _types(self) -> Mapping[str, str]:
        return dict.fromkeys(self.numeric, "double") | dict.fromkeys(
            self.categorical, "string"
        )

    @property
    def _inputs(self) -> Inputs:
        means = [
            encoding for name in self.numeric for encoding in self._encodings(name)
        ]
        modes = [
            encoding for name in self.categorical for encoding in self._encodings(name)
        ]
        numeric, categorical = (
            output_column_mapping(names, prefix=_FILLED)
            for names in (self.numeric, self.categorical)
        )
        return Inputs([*numeric, *means], [*categorical, *modes], standardise=False)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in self._types.items()}
        )

    def _encodings(self, name: str) -> dict[str, list[str]]:
        return {f"_{name}_by_{key}": [key] for key in self.given}

    def _starting_stage(self, name: str) -> Stage:
        keys = self._encodings(name)
        outputs = output_column_mapping([name], prefix=_FILLED)
        if name in self.categorical:
            return Parallel([Impute(outputs, "mode"), GroupMode(keys, name)])
        return Parallel(
            [
                Impute(outputs),
                TargetEncoder(
                    keys, name, Smoothed(1.0), _ENCODING_FOLDS, f"_fold_{name}"
                ),
            ]
        )

    @staticmethod
    def _next_link(
        train_df: DataFrame, name: str, design: Design, chain: Sequence[ImputationStep]
    ) -> list[ImputationStep]:
        """Fit a step that predicts a column from the others as imputed so far. Return [] if it is never observed."""
        classes = design.categories.get(_FILLED + name)

        def compute_moments(batch: pa.RecordBatch) -> dict[int, Moments]:
            columns = _columns_by_name(batch)
            _apply_chain(columns, design, chain)
            return {0: Moments.of(design.matrix(columns))}

        moments = sum_batches(train_df, compute_moments, Moments).get(0)
        if moments is None:
            return []
        # On these rows the working copy holds only observed values, so its matrix columns are the targets.
        is_target = np.array(
            [source == _FILLED + name for _, source in design.features()]
        )
        fit = moments.least_squares(
            np.flatnonzero(~is_target).tolist(),
            np.flatnonzero(is_target).tolist(),
            ridge=1.0,
        )
        return [ImputationStep(name, classes, fit.inputs, fit.intercept, fit.weights)]

    def _errors(
        self,
        holdout_df: DataFrame,
        design: Design | None,
        chain: Sequence[ImputationStep],
    ) -> DataFrame:
        """Compute each step's RMSE or misclassification rate on the held-out rows with an observed value."""

        def sum_squared_errors(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
            sums = {}
            for i, (step, estimate) in enumerate(
                zip(
                    chain,
                    _apply_chain(_columns_by_name(batch), design, chain),
                    strict=True,
                )
            ):
                error_fn = pc.subtract if step.classes is None else pc.not_equal
                holdout_errors = error_fn(batch[step.column], estimate).filter(
                    batch[f"_checks_{step.column}"]
                )
                errors = to_matrix(holdout_errors.drop_null())
                sums[i] = np.array([len(errors), (errors**2).sum()])
            return sums

        records = []
        for i, (n, sum_squares) in sorted(
            sum_batches(holdout_df, sum_squared_errors).items()
        ):
            metric, power = (
                ("rmse", 0.5) if chain[i].classes is None else ("error_rate", 1.0)
            )
            error = float((sum_squares / n) ** power) if n else None
            records.append(
                (i * self.rounds // len(chain) + 1, chain[i].column, metric, error)
            )
        return create_small_dataframe(
            holdout_df.sparkSession,
            records,
            "round_no int, column_name string, metric string, error double",
        )
