"""Learner adapter for any MLlib regressor or classifier, such as boosted trees, random forests or perceptrons."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, classification, regression
from pyspark.ml import Model as SparkModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.vectors import softmax
from foldspar.models.learners import (
    Designs,
    Learner,
    group_key_column,
    map_design,
    explode_groups,
)
from foldspar.operators.materialize import collect_bounded, pin, create_small_dataframe
from foldspar.operators.splits import DEFAULT_SEED, in_sample
from foldspar.operators.stages import State
from foldspar.session import map_concurrently


@dataclass(frozen=True, kw_only=True)
class MllibLearner(Learner):
    """Wraps the ``pyspark.ml.regression`` or ``pyspark.ml.classification`` class named by ``estimator``.

    If ``validation_fraction`` is set, boosted trees hold out that fraction of rows for early stopping. For a
    perceptron, ``layers`` excludes the input layer, whose size is only known once the inputs are fitted.
    Models for different groups are trained concurrently.
    """

    estimator: str
    params: Mapping[str, object] = field(default_factory=dict)
    validation_fraction: float = 0.0
    layers: Sequence[int] = ()

    @property
    def classifies(self) -> bool:
        return not hasattr(regression, self.estimator)

    def train(
        self, examples: DataFrame, designs: Designs
    ) -> dict[Hashable, SparkModel]:
        features = self.features(designs, F.col("_group")).alias("_features")
        columns = [
            F.col("_group").alias("group"),
            F.col("_label").cast("double"),
            features,
        ]
        train_df = pin(explode_groups(examples).select(columns), partition_by=["group"])
        is_validation = in_sample(["_features"], self.validation_fraction)
        train_df = train_df.withColumns(
            {"_validate": is_validation, "_features": array_to_vector("_features")}
        )

        def fit_group(key: Hashable) -> SparkModel:
            return self._estimator(len(designs[key].features())).fit(
                train_df.filter(F.col("group") == key)
            )

        return dict(
            zip(
                designs,
                map_concurrently(examples.sparkSession, fit_group, designs),
                strict=True,
            )
        )

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        group_col = group_key_column(by)
        models = state["models"]
        null_output = F.lit(None).cast("array<double>" if self.classifies else "double")
        result_df = rows.filter(
            ~F.coalesce(group_col.isin(*models), F.lit(False))
        ).withColumn(self.output, null_output)
        for key, model in models.items():
            vectors = array_to_vector(
                self.features({key: state["designs"][key]}, group_col)
            )
            scored_df = model.transform(
                rows.filter(group_col == key).withColumn("_features", vectors)
            )
            result_df = result_df.union(
                scored_df.withColumn(self.output, self._result(model)).select(
                    result_df.columns
                )
            )
        return result_df

    def features(self, designs: Designs, group_col: Column) -> Column:
        """Return an array column containing each row's design matrix features."""
        return map_design(self.inputs, designs, group_col, lambda _, matrix: matrix)

    def importances(self, spark: SparkSession, state: State) -> DataFrame:
        """Return each input column's fraction of the total split gain, per tree model."""
        records = [
            (key, source, float(importance))
            for key, model in state["models"].items()
            for (_, source), importance in zip(
                state["designs"][key].features(),
                model.featureImportances.toArray(),
                strict=True,
            )
        ]
        importances_df = create_small_dataframe(
            spark, records, "split int, feature string, share double"
        )
        return importances_df.groupBy("split", "feature").agg(
            F.sum("share").alias("importance")
        )

    def error_by_round(
        self, rows: DataFrame, state: State, by: str, subset_col: Column
    ) -> DataFrame:
        """Return each boosted regressor's ``rmse`` after every ``round_no``, per subset (``part``) of its rows."""
        examples = self.examples(rows, [by], subset_col.alias("part")).filter(
            F.col("_group").isin(*state["models"])
        )
        features = self.features(state["designs"], F.col("_group")).alias("_features")
        eval_df = pin(
            examples.select(F.col("_group").alias(by), "part", "_label", features),
            [by, "part"],
        )
        keys = collect_bounded(
            eval_df.select(by, "part").distinct(), "models and parts"
        )

        def evaluate_subset(subset_key: tuple[Hashable, str]) -> list[tuple]:
            subset_df = eval_df.filter(
                (F.col(by) == subset_key[0]) & (F.col("part") == subset_key[1])
            )
            subset_df = subset_df.withColumn("_features", array_to_vector("_features"))
            mse_by_round = state["models"][subset_key[0]].evaluateEachIteration(
                subset_df, "squared"
            )
            return [
                (*subset_key, round_no, mse**0.5)
                for round_no, mse in enumerate(mse_by_round, 1)
            ]

        records = [
            record
            for curve in map_concurrently(rows.sparkSession, evaluate_subset, keys)
            for record in curve
        ]
        return create_small_dataframe(
            rows.sparkSession,
            records,
            f"{by} int, part string, round_no int, rmse double",
        )

    def _estimator(self, num_features: int) -> Estimator:
        estimator = getattr(
            classification if self.classifies else regression, self.estimator
        )()
        common_params = {
            "featuresCol": "_features",
            "labelCol": "_label",
            "predictionCol": "_predicted",
            "rawPredictionCol": "_raw",
            "probabilityCol": "_probability",
            "seed": DEFAULT_SEED,
        }
        default_params = {
            name: value
            for name, value in common_params.items()
            if estimator.hasParam(name)
        }
        if self.validation_fraction:
            default_params["validationIndicatorCol"] = "_validate"
        if self.layers:
            default_params["layers"] = [num_features, *self.layers]
        for name, value in {**default_params, **self.params}.items():
            estimator.set(estimator.getParam(name), value)
        return estimator

    def _result(self, model: SparkModel) -> Column:
        if not self.classifies:
            return F.col("_predicted")
        return (
            vector_to_array("_probability")
            if model.hasParam("probabilityCol")
            else softmax(vector_to_array("_raw"))
        )
