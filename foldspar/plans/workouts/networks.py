"""Neural network calorie regression, which learns feature interactions automatically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.statistics import rmse
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.regression_networks import NetworkRegressor
from foldspar.models.validation import Model
from foldspar.operators.splits import modulo_fold, early_stopping_condition
from foldspar.plans import job
from foldspar.plans.workouts import (
    LOG_TARGET,
    read_labelled_workouts,
    read_workouts,
    to_calories,
)
from foldspar.plans.workouts.models import BASE_INPUTS
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

FOLDS = 3


@job
def calorie_network_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hidden: Sequence[int] = (32, 16),
    error: str = "squared",
) -> DataFrame:
    """Cross-validate a neural network on log calories, reducing the learning rate when validation loss plateaus."""
    workspace = Workspace(spark, out_dir)
    network = NetworkRegressor(
        inputs=BASE_INPUTS,
        label=LOG_TARGET,
        output="log_prediction",
        error=error,
        hidden=hidden,
        rate=0.01,
        rate_cuts=1,
        step_rows=64,
        stop_on=early_stopping_condition(["id"]),
    )
    model = Model(network, derive={"heart_rate": "nullif(heart_rate, 0)"})
    scorer = per_fold_scorer(rmse=rmse(LOG_TARGET, "log_prediction"))
    experiment = Experiment(
        model, range(FOLDS), ["id", LOG_TARGET, "log_prediction"], scorer
    )
    labelled = train_rows(read_labelled_workouts(spark, data_dir)).withColumn(
        "fold", modulo_fold("id", FOLDS)
    )
    result = experiment.run(
        workspace, labelled, filter_by_source(read_workouts(spark, data_dir), "test")
    )
    calories = to_calories("log_prediction").alias("calories")
    workspace.write_csv("submission", result.test_predictions.select("id", calories))
    return result.predictions.select("id", "fold", "log_prediction", calories)
