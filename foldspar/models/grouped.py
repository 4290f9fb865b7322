"""Per-group logistic regression that scales to any number of groups."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import add_all, all_known
from foldspar.functions.vectors import softmax
from foldspar.models.softmax import Curvature, minimise
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.matrices import group_row_indices, sum_batches, to_matrix
from foldspar.operators.stages import Stage, State

_WEIGHTS_SCHEMA = "_group string, weights array<array<double>>"

# Fit large groups in batches to limit how much data each Newton step collects to the driver.
_LARGE_GROUPS_PER_BATCH = 200


@dataclass(frozen=True)
class GroupLogistic(Stage):
    """Multinomial logistic regression fitted per ``by`` group, using the classes present in that group.

    Groups with at most ``max_task_rows`` rows are fitted in a single task. Larger groups stay distributed,
    with each Newton step aggregated across tasks. The output column maps each class to its probability.
    """

    columns: Sequence[str]
    label: str
    output: str = "probabilities"
    penalty: float = 1.0
    tolerance: float = 1e-8
    max_task_rows: int = 50_000

    def learn(self, rows: DataFrame, by: list[str]) -> State:
        complete_df = rows.filter(all_known(self.label, *self.columns))
        groups_df = complete_df.groupBy(*by).agg(
            F.count("*").alias("_size"),
            F.sort_array(F.collect_set(self.label)).alias("classes"),
        )
        groups_df = pin(groups_df.withColumn("_group", F.to_json(F.struct(*by))))
        training_df = lookup(complete_df, groups_df, by).select(
            "_group",
            "_size",
            F.array_size("classes").alias("_classes"),
            (F.array_position("classes", F.col(self.label)) - 1).alias("_label"),
            F.array(*self.columns).alias("_inputs"),
        )
        is_small_group = F.col("_size") <= self.max_task_rows
        weights_df = self._fit_in_tasks(training_df.filter(is_small_group))
        pending_df = (
            groups_df.filter(~is_small_group)
            .select("_group", F.array_size("classes"))
            .orderBy("_group")
        )
        while batch := dict(pending_df.take(_LARGE_GROUPS_PER_BATCH)):
            batch_df = training_df.filter(
                ~is_small_group & F.col("_group").between(min(batch), max(batch))
            )
            weights_df = weights_df.union(self._fit_across_tasks(pin(batch_df), batch))
            pending_df = pending_df.filter(F.col("_group") > max(batch))
        return {
            "models": groups_df.join(weights_df, "_group").select(
                *by, F.struct("classes", "weights").alias("_model")
            )
        }

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        features = [F.lit(1.0), *map(F.col, self.columns)]
        scores = F.transform(
            "_model.weights",
            lambda weights: add_all(weights[i] * x for i, x in enumerate(features)),
        )
        scored_df = lookup(rows, state["models"], by).withColumn(
            "_scores", F.when(all_known(*self.columns), scores)
        )
        probabilities = F.map_from_arrays("_model.classes", softmax("_scores"))
        return scored_df.withColumn(self.output, probabilities).drop(
            "_model", "_scores"
        )

    def lineage(self) -> dict[str, list[str]]:
        return {self.output: list(self.columns)}

    def _fit_in_tasks(self, training_df: DataFrame) -> DataFrame:
        penalty, tolerance = self.penalty, self.tolerance

        def fit_group(group: pa.Table) -> pa.Table:
            features = to_matrix(group["_inputs"].combine_chunks())
            labels = group["_label"].to_numpy()
            shape = {0: (group["_classes"][0].as_py(), features.shape[1])}
            weights = minimise(
                lambda params: {0: Curvature.of(features, labels, params[0])},
                shape,
                penalty,
                tolerance,
            )
            return pa.table(
                {"_group": group["_group"][:1], "weights": [weights[0].tolist()]}
            )

        return training_df.groupBy("_group").applyInArrow(fit_group, _WEIGHTS_SCHEMA)

    def _fit_across_tasks(
        self, training_df: DataFrame, classes: dict[str, int]
    ) -> DataFrame:
        def evaluate_objective(
            params: dict[Hashable, np.ndarray],
        ) -> dict[Hashable, Curvature]:
            def evaluate_batch(batch: pa.RecordBatch) -> dict[Hashable, Curvature]:
                features = to_matrix(batch["_inputs"])
                labels = batch["_label"].to_numpy()
                group_indices = (
                    (key, idx)
                    for key, idx in group_row_indices(batch["_group"])
                    if key in params
                )
                return {
                    key: Curvature.of(features[idx], labels[idx], params[key])
                    for key, idx in group_indices
                }

            return sum_batches(training_df, evaluate_batch, Curvature)

        shapes = {
            key: (num_classes, len(self.columns))
            for key, num_classes in classes.items()
        }
        fitted = minimise(evaluate_objective, shapes, self.penalty, self.tolerance)
        return create_small_dataframe(
            training_df.sparkSession,
            [(key, weights.tolist()) for key, weights in fitted.items()],
            _WEIGHTS_SCHEMA,
        )
