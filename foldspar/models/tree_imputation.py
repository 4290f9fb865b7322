"""Iterative imputation of multiple columns with boosted trees, each using the other columns' imputed values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import constant
from foldspar.functions.statistics import accuracy, rmse
from foldspar.models.inputs import Inputs
from foldspar.models.leafwise.learner import LeafwiseTrees
from foldspar.operators.materialize import (
    distinct_values,
    pin,
    release,
    create_small_dataframe,
)
from foldspar.operators.stages import Fitted, Stage, State
from foldspar.session import map_concurrently
from foldspar.sources.saved import Saveable


@dataclass(frozen=True)
class Estimator(Saveable):
    """The fitted trees for one column in one round. ``classes`` is set only for categorical columns."""

    column: str
    classes: Sequence[str] | None
    trees: Fitted

    def estimate(self, df: DataFrame) -> DataFrame:
        predictions_df = self.trees.transform(df)
        output_col = self.trees.stage.output
        if self.classes is None:
            return predictions_df
        class_idx = (
            F.array_position(output_col, F.array_max(output_col)).cast("int") - 1
        )
        return predictions_df.withColumn(
            output_col, F.get(constant(list(self.classes), "array<string>"), class_idx)
        )


@dataclass(frozen=True)
class TreeImpute(Stage):
    """A variant of ``ChainedImpute`` for non-linear relationships, with the same settings, outputs and ``errors``.

    Each column is modelled by a copy of ``trees``, whose configured inputs and label are ignored. Trees need no
    initial fill values or encodings: the first round uses the nulls and the ``given`` categorical columns directly,
    and each later round uses the previous round's imputed values. Models within a round are fitted concurrently.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    given: Sequence[str]
    trees: LeafwiseTrees = LeafwiseTrees(inputs=Inputs(), label="")
    validate: Mapping[str, str] = field(default_factory=dict)
    rounds: int = 2

    handles_groups = False

    def learn(self, df: DataFrame, by: list[str]) -> State:
        holdout_flags = {
            f"_checks_{name}": F.expr(f"({self.validate.get(name, 'false')}) <=> true")
            for name in self._types
        }
        helper_cols = holdout_flags | {"_row_id": F.expr(self.trees.row_id)}
        imputed_df = pin(
            self._started(
                df.withColumns(helper_cols).select(
                    *self._types, *self.given, *helper_cols
                )
            )
        )
        chain, errors = [], []
        for round_no in range(1, self.rounds + 1):
            chain.append(
                map_concurrently(
                    df.sparkSession,
                    lambda name: self._fit_column(imputed_df, name),
                    self._types,
                )
            )
            previous_df, imputed_df = imputed_df, pin(
                _fill_with_estimates(imputed_df, chain[-1])
            )
            release(previous_df)
            errors += [(round_no, *error) for error in self._errors(imputed_df)]
        release(imputed_df)
        schema = "round_no int, column_name string, metric string, error double"
        return {
            "chain": chain,
            "errors": create_small_dataframe(df.sparkSession, errors, schema),
        }

    def apply(self, df: DataFrame, state: State, by: list[str]) -> DataFrame:
        imputed_df = self._started(df)
        for estimators in state["chain"]:
            imputed_df = _fill_with_estimates(imputed_df, estimators)
        flags = {
            f"{name}_imputed": F.isnull(name) & F.isnotnull(f"{name}_estimate")
            for name in self._types
        }
        result_df = imputed_df.withColumns(
            flags | {name: F.col(f"_filled_{name}") for name in self._types}
        )
        return result_df.select(
            *df.columns, *flags, *[f"{name}_estimate" for name in self._types]
        )

    def lineage(self) -> dict[str, list[str]]:
        return {name: [*self._types, *self.given] for name in self._types}

    @property
    def _types(self) -> Mapping[str, str]:
        return dict.fromkeys(self.numeric, "double") | dict.fromkeys(
            self.categorical, "string"
        )

    def _started(self, df: DataFrame) -> DataFrame:
        cast_cols = {
            name: F.col(name).cast(dtype) for name, dtype in self._types.items()
        }
        return df.withColumns(
            cast_cols | {f"_filled_{name}": value for name, value in cast_cols.items()}
        )

    def _fit_column(self, df: DataFrame, name: str) -> Estimator:
        train_df = df.filter(~F.col(f"_checks_{name}"))
        classes = None
        label = F.col(name)
        if name in self.categorical:
            classes = distinct_values(train_df, name)
            label = F.array_position(constant(classes, "array<string>"), label) - 1
        numeric_cols, categorical_cols = (
            [f"_filled_{n}" for n in names if n != name]
            for names in (self.numeric, self.categorical)
        )
        trees = replace(
            self.trees,
            inputs=Inputs(numeric_cols, [*categorical_cols, *self.given]),
            label="_known",
            row_id="_row_id",
            classes=0 if classes is None else max(len(classes), 2),
            output=f"{name}_estimate",
        )
        return Estimator(name, classes, trees.fit(train_df.withColumn("_known", label)))

    def _errors(self, df: DataFrame) -> list[tuple[str, str, float | None]]:
        """Compute each column's RMSE or misclassification rate on held-out rows with an observed value."""
        metrics = {}
        for name in self._types:
            metric_args = (
                F.when(F.col(f"_checks_{name}"), F.col(name)),
                f"{name}_estimate",
            )
            metric, error = (
                ("rmse", rmse(*metric_args))
                if name in self.numeric
                else ("error_rate", 1 - accuracy(*metric_args))
            )
            metrics[name, metric] = error
        return [
            (*key, error)
            for key, error in zip(
                metrics, df.agg(*metrics.values()).first(), strict=True
            )
        ]


def _fill_with_estimates(df: DataFrame, estimators: Sequence[Estimator]) -> DataFrame:
    for estimator in estimators:
        df = estimator.estimate(df)
    names = [estimator.column for estimator in estimators]
    return df.withColumns(
        {f"_filled_{name}": F.coalesce(name, f"{name}_estimate") for name in names}
    )
