"""Evaluation, tracking and stacking of log-calorie predictions from earlier experiments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldspar.functions.numeric import add_all, all_known
from foldspar.functions.statistics import mape, r_squared, rmse
from foldspar.operators import metrics
from foldspar.operators.joins import join_and_coalesce, merge_columns
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.moments import moments
from foldspar.plans import job
from foldspar.plans.workouts import (
    LOG_TARGET,
    TABLE,
    read_labelled_workouts,
    read_workouts,
    to_calories,
)
from foldspar.sources.experiments import ExperimentStore
from foldspar.sources.predictions import (
    read_all_runs,
    read_first_runs,
    read_latest_runs,
    pivot_latest_runs,
)
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

BASE_MODELS = ["boost", "forest", "net", "ridge"]


def _read_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every run's out-of-fold predictions to the actual calories and materialize the result."""
    predictions = (
        read_all_runs(spark, data_dir, TABLE)
        .drop("scores")
        .filter(all_known("fold", "prediction"))
    )
    return pin(
        predictions.join(
            read_labelled_workouts(spark, data_dir).select(
                "id", "calories", LOG_TARGET
            ),
            "id",
        )
    )


@job
def experiment_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all stored runs into an experiment store and return the run retained for each model."""
    store = ExperimentStore(Workspace(spark, out_dir))
    store.offer(
        _read_oof_predictions(spark, data_dir).drop("calories"),
        rmse(LOG_TARGET, "prediction"),
    )
    return store.summary()


@job
def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold metrics, including 1%-trimmed RMSE, and each run's RMSE mean and standard deviation."""
    scored = _read_oof_predictions(spark, data_dir)
    fold_keys = ["model_name", "run_no", "fold"]
    fold_metrics = scored.groupBy(*fold_keys).agg(
        F.count("*").alias("n"),
        rmse(LOG_TARGET, "prediction").alias("rmse"),
        r_squared(LOG_TARGET, "prediction").alias("r2"),
        mape("calories", to_calories("prediction")).alias("mape"),
    )
    trimmed_metrics = metrics.trimmed_rmse(
        scored.withColumn("residual", F.col(LOG_TARGET) - F.col("prediction")),
        "residual",
        fold_keys,
    )
    run_window = Window.partitionBy("model_name", "run_no")
    return fold_metrics.join(trimmed_metrics, fold_keys).withColumns(
        {
            "run_mean": F.avg("rmse").over(run_window),
            "run_std": F.stddev_pop("rmse").over(run_window),
        }
    )


@job
def residual_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sex, ten-year age and five-minute duration groups by the error of the mean ensemble."""
    ensemble = (
        read_latest_runs(spark, data_dir, TABLE)
        .groupBy("id")
        .agg(F.avg("prediction").alias("prediction"))
    )
    scored = train_rows(read_labelled_workouts(spark, data_dir)).join(ensemble, "id")
    groupings = {
        "sex": F.col("sex"),
        "age": F.expr("floor(age / 10)"),
        "duration": F.expr("floor(duration / 5)"),
    }
    return metrics.residuals_by(
        scored.withColumn("residual", F.col(LOG_TARGET) - F.col("prediction")),
        "residual",
        groupings,
    )


@job
def stack_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit least-squares stacking weights on four models' out-of-fold predictions and apply them to the test set."""
    workspace = Workspace(spark, out_dir)
    workouts = filter_by_source(read_workouts(spark, data_dir), "train", "test").select(
        "id", "src", "calories"
    )
    stack_inputs = workspace.write(
        "stack_inputs",
        workouts.join(
            pivot_latest_runs(spark, data_dir, TABLE, BASE_MODELS), "id", "left"
        ),
    )
    log_prediction = F.lit(None).cast("double")
    if summary := moments(
        train_rows(stack_inputs).filter("calories > 0"),
        [*BASE_MODELS, F.log1p("calories")],
    ):
        fit = summary.least_squares(range(len(BASE_MODELS)), len(BASE_MODELS))
        weights = zip(
            ["intercept", *BASE_MODELS],
            [float(fit.intercept), *fit.weights.tolist()],
            strict=True,
        )
        workspace.write(
            "coefficients",
            create_small_dataframe(spark, list(weights), "term string, weight double"),
        )
        log_prediction = fit.expression(BASE_MODELS)
    test_predictions = filter_by_source(stack_inputs, "test").select(
        "id",
        log_prediction.alias("log_prediction"),
        to_calories(log_prediction).alias("calories"),
    )
    workspace.write_csv("submission", test_predictions.select("id", "calories"))
    return test_predictions


@job
def aligned_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join the targets with each model's first run, then overwrite each model's column with its latest run.

    Returns one row per id in the workouts table or any first run; ``sources`` counts how many of them contain it.
    """
    first_runs = pin(
        read_first_runs(spark, data_dir, TABLE).select("id", "model_name", "prediction")
    )
    tables = [read_workouts(spark, data_dir).select("id", "src", "calories")]
    tables += [
        first_runs.filter(F.col("model_name") == name).selectExpr(
            "id", f"prediction AS {name}"
        )
        for name in BASE_MODELS
    ]
    aligned = join_and_coalesce(
        [
            table.withColumn(f"_in_{index}", F.lit(1))
            for index, table in enumerate(tables)
        ]
    )
    source_count = add_all(
        F.zeroifnull(f"_in_{index}") for index in range(len(tables))
    ).alias("sources")
    updated = merge_columns(
        pivot_latest_runs(spark, data_dir, TABLE, BASE_MODELS),
        aligned,
        ["id"],
        skewed=False,
    )
    return updated.select("id", source_count, "src", "calories", *BASE_MODELS)
