"""Calorie regression models, and classifiers that detect distribution shift and label noise."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions import polynomial
from foldspar.functions.numeric import bin_index
from foldspar.functions.statistics import rmse
from foldspar.models import hooks
from foldspar.models.boosting import BoostedTrees
from foldspar.models.diagnostics import (
    detect_shift,
    flag_unexplained_errors,
    learning_curve,
)
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.inputs import Inputs
from foldspar.models.learners import LeastSquares
from foldspar.models.mllib import MllibLearner
from foldspar.models.neighbors import with_knn_mean
from foldspar.models.stumps import BoostedStumps
from foldspar.models.validation import FINAL, SPLIT, Model, explode_splits, held_out
from foldspar.operators.imputers import ConditionalImpute
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, spread
from foldspar.operators.ranks import exact_quantiles, quantile
from foldspar.operators.scalers import column_statistics
from foldspar.operators.splits import holdout_flags, modulo_fold, with_stratified_folds
from foldspar.plans import job
from foldspar.plans.workouts import (
    INPUT_COLUMNS,
    LOG_TARGET,
    TABLE,
    read_labelled_workouts,
    read_workouts,
    to_calories,
)
from foldspar.session import map_concurrently
from foldspar.sources.experiments import ExperimentStore
from foldspar.sources.predictions import pivot_latest_runs
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

BASE_INPUTS = Inputs(INPUT_COLUMNS, ["sex"])

# Calories depend multiplicatively on the inputs. A heart rate of 0 has no logarithm and is treated as missing.
_LOG_FEATURES = polynomial.logs(INPUT_COLUMNS)

# Duration and heart rate are too important for global mean imputation, so impute them from correlated features.
CALORIE_MODEL = Model(
    LeastSquares(
        inputs=Inputs(list(_LOG_FEATURES), ["sex"]),
        label=LOG_TARGET,
        output="log_prediction",
        ridge=1.0,
    ),
    derive={
        **_LOG_FEATURES,
        "warmth": "rint(body_temp * 5)",
        "minutes": "rint(duration)",
    },
    stages=[
        ConditionalImpute(
            {"duration_log": ["warmth"], "heart_rate_log": ["minutes"]}, "mean"
        )
    ],
)


@job
def calorie_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate ``CALORIE_MODEL``, stratified by duration decile, and average test predictions across folds."""
    workspace = Workspace(spark, out_dir)
    labelled = train_rows(read_labelled_workouts(spark, data_dir))
    deciles = exact_quantiles(
        labelled, "duration", [decile / 10 for decile in range(1, 10)]
    )
    stratum = F.coalesce(bin_index("duration", deciles), F.lit(0))
    labelled = with_stratified_folds(
        labelled.withColumn("stratum", stratum), ["id"], ["stratum"], folds=5
    )
    test_df = filter_by_source(read_workouts(spark, data_dir), "test").withColumn(
        "stratum", stratum
    )

    scorer = per_fold_scorer(rmse=rmse(LOG_TARGET, "log_prediction"))
    columns = ["id", "stratum", LOG_TARGET, "log_prediction"]
    experiment = Experiment(CALORIE_MODEL, range(5), columns, scorer, bagged=True)
    result = experiment.run(workspace, labelled, test_df)
    bagged = result.test_predictions.groupBy("id", "stratum").agg(
        F.avg("log_prediction").alias("log_prediction")
    )
    calories = to_calories("log_prediction").alias("calories")
    workspace.write_csv("submission", bagged.select("id", calories))
    all_predictions = result.out_of_fold.unionByName(bagged, allowMissingColumns=True)
    return all_predictions.select("id", "stratum", "fold", "log_prediction", calories)


@job
def boosting_learning_curve(
    spark: SparkSession, data_dir: str, *, depth: int = 3
) -> DataFrame:
    """Report training and validation error for each of 100 boosting rounds, and the best stopping round."""
    learner = BoostedTrees(
        inputs=Inputs(INPUT_COLUMNS, ["sex"], fill=False),
        label=LOG_TARGET,
        depth=depth,
        max_rounds=100,
    )
    train_df = train_rows(read_labelled_workouts(spark, data_dir)).withColumn(
        "fold", modulo_fold("id", 5)
    )
    return learning_curve(learner, train_df)


@job
def nearest_neighbor_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    neighbors: int = 40,
    inputs: Sequence[str] = tuple(INPUT_COLUMNS),
) -> DataFrame:
    """Predict log calories with k-NN regression, out of fold for training rows and from all folds for test rows.

    Each feature is scaled by its 1st-to-99th percentile range among the candidate neighbors.
    """
    workspace = Workspace(spark, out_dir)
    labelled = train_rows(read_labelled_workouts(spark, data_dir), *inputs).withColumn(
        "fold", modulo_fold("id", 5)
    )
    test_df = filter_by_source(read_workouts(spark, data_dir), "test").dropna(
        subset=list(inputs)
    )
    exploded = explode_splits(labelled, [*range(5), FINAL])
    candidates = exploded.filter(~held_out(exploded))
    quantile_range = quantile("value", 0.99) - quantile("value", 0.01)
    scales = pin(
        column_statistics(
            candidates,
            inputs,
            [SPLIT],
            F.when(quantile_range != 0, quantile_range),
            "unit",
            ordered=True,
        )
    )

    def to_scaled_points(df: DataFrame) -> DataFrame:
        point = F.array(
            *[
                F.col(name) / F.coalesce(F.col("unit")[name], F.lit(1.0))
                for name in inputs
            ]
        )
        columns = [
            F.col(SPLIT).alias("space"),
            point.alias("point"),
            F.col(LOG_TARGET).alias("value"),
        ]
        return lookup(df, scales, [SPLIT]).select("id", "fold", *columns)

    queries = labelled.unionByName(test_df, allowMissingColumns=True).withColumn(
        SPLIT, F.nvl("fold", F.lit(FINAL))
    )
    knn_means = with_knn_mean(
        to_scaled_points(candidates), to_scaled_points(queries), neighbors
    )
    predictions = workspace.write(
        "predictions",
        knn_means.selectExpr("id", "fold", "mean AS log_prediction", "radius", "value"),
    )
    workspace.write(
        "fold_scores",
        per_fold_scorer(rmse=rmse("value", "log_prediction"))(
            predictions.dropna(subset="fold")
        ),
    )
    return predictions.drop("value")


@job
def adversarial_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run adversarial validation of train against test and org; an AUC near 0.5 indicates similar distributions."""
    report = detect_shift(
        read_workouts(spark, data_dir),
        BASE_INPUTS,
        "src",
        "train",
        modulo_fold("id", 5) < 3,
    )
    return report.withColumnRenamed("src", "other_src")


@job
def noisy_row_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tail: float = 0.18,
) -> DataFrame:
    """Flag rows with large residuals whose sign the features do not explain, and write a training set without them."""
    workspace = Workspace(spark, out_dir)
    predictions = pivot_latest_runs(spark, data_dir, TABLE, ["boost"])
    scored = train_rows(read_labelled_workouts(spark, data_dir)).join(predictions, "id")
    errors = scored.withColumns(
        {"error": F.col("boost") - F.col(LOG_TARGET), "fold": modulo_fold("id", 10)}
    )
    flagged = flag_unexplained_errors(errors, "error", BASE_INPUTS, folds=10, tail=tail)
    noise_flags = workspace.write(
        "verdicts",
        flagged.select("id", "error", "side", "fold", "predicted_side", "noisy"),
    )
    clean_df = train_rows(read_workouts(spark, data_dir)).join(
        noise_flags.filter("noisy"), "id", "left_anti"
    )
    workspace.write("training_set", clean_df)
    return noise_flags


@job
def training_recipe_comparison(
    spark: SparkSession, data_dir: str, *, repeats: int = 5
) -> DataFrame:
    """Compare RMSE per repeat for recipes that add org rows, clip the target, deduplicate or drop invalid rows.

    Each recipe changes only the training data, and all are scored on the same repeated 20% holdouts.
    """
    labelled = filter_by_source(read_labelled_workouts(spark, data_dir), "train", "org")
    workouts = labelled.withColumn(
        "fold", F.when(F.col("src") == "train", holdout_flags(["id"], repeats, 0.2))
    )
    recipes = {
        "as_given": [train_rows],
        "with_org_rows": [],
        "clipped_target": [train_rows, hooks.clip_to_quantiles(LOG_TARGET, 0.01, 0.99)],
        "smallest_of_duplicates": [
            train_rows,
            hooks.keep_smallest_of_duplicates(["sex", *INPUT_COLUMNS], LOG_TARGET),
        ],
        "without_faulty_pulse": [
            train_rows,
            hooks.drop_rows(labelled.filter("nvl(heart_rate, 0) = 0").select("id")),
        ],
    }

    def score_recipe(recipe: str) -> DataFrame:
        predictor, prepared = CALORIE_MODEL.fit_splits(
            workouts, range(repeats), recipes[recipe]
        )
        predictions = predictor.predict_out_of_fold(prepared)
        by_repeat = predictions.groupBy(
            F.lit(recipe).alias("recipe"), F.col(SPLIT).alias("repeat")
        )
        return by_repeat.agg(
            F.count("*").alias("n"), rmse(LOG_TARGET, "log_prediction").alias("rmse")
        )

    return reduce(DataFrame.union, map_concurrently(spark, score_recipe, recipes))


@job
def calorie_model_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a linear model, boosted stumps and a random forest, and save the runs to an experiment store.

    The stored out-of-fold predictions can then be used for blending or stacking.
    """
    forest_params = {"numTrees": 16, "maxDepth": 7, "featureSubsetStrategy": "0.6"}
    learners = {
        "linear": LeastSquares(inputs=BASE_INPUTS, label=LOG_TARGET),
        "stumps": BoostedStumps(inputs=BASE_INPUTS, label=LOG_TARGET, trees=100),
        "forest": MllibLearner(
            inputs=BASE_INPUTS,
            label=LOG_TARGET,
            estimator="RandomForestRegressor",
            params=forest_params,
        ),
    }
    store = ExperimentStore(Workspace(spark, out_dir))
    if pending_models := sorted(learners.keys() - store.models()):
        train_df = pin(
            spread(train_rows(read_labelled_workouts(spark, data_dir))).withColumn(
                "fold", modulo_fold("id", 3)
            )
        )

        def cross_validate(name: str) -> DataFrame:
            predictor, prepared = Model(learners[name]).fit_splits(train_df, range(3))
            run_columns = [F.lit(name).alias("model_name"), F.lit(1).alias("run_no")]
            return pin(
                predictor.predict_out_of_fold(prepared).select(
                    *run_columns, "id", "fold", LOG_TARGET, "prediction"
                )
            )

        runs = reduce(
            DataFrame.union, map_concurrently(spark, cross_validate, pending_models)
        )
        store.offer(runs, rmse(LOG_TARGET, "prediction"))
    return store.summary()
