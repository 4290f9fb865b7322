"""Feature screening, model training and classifier error analysis for the wellbeing survey."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import add_all, all_known, round_even
from foldspar.functions.statistics import accuracy
from foldspar.models.boosting import BoostedTrees
from foldspar.models.diagnostics import store_boosting_report
from foldspar.models.experiment import Experiment
from foldspar.models.inputs import Inputs
from foldspar.models.learners import Logistic
from foldspar.models.networks import NetworkClassifier
from foldspar.models.validation import Model
from foldspar.operators import association, metrics, screening
from foldspar.operators.binning import QuantileBins
from foldspar.operators.blending import BLEND_DECIMALS, score_cumulative_ensembles
from foldspar.operators.encoders import GroupStatistic
from foldspar.operators.joins import lookup_all
from foldspar.operators.materialize import distinct_values, pin
from foldspar.operators.ordering import Ordering
from foldspar.operators.reshape import melt
from foldspar.operators.splits import (
    modulo_fold,
    early_stopping_condition,
    with_stratified_folds,
)
from foldspar.operators.target_encoding import Smoothed, TargetEncoder
from foldspar.plans import job
from foldspar.plans.wellbeing import LABEL, TABLE, read_answers
from foldspar.sources.predictions import (
    read_latest_runs,
    pivot_latest_runs,
    list_model_names,
)
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

CATEGORICAL_COLUMNS = [
    "gender",
    "city",
    "occupation",
    "profession",
    "sleep_duration",
    "dietary_habits",
    "family_history",
]
NUMERIC_COLUMNS = [
    "age",
    "cgpa",
    "work_hours",
    "financial_stress",
    "academic_pressure",
    "work_pressure",
]
BASE_MODELS = ["boost", "forest", "net", "ridge"]

# An L2 penalty of 0.2 on both classes' weights equals 0.1 on the log-odds weights w: 10 * loss + ||w||^2 / 2.
META_MODEL = Model(
    Logistic(
        inputs=Inputs(BASE_MODELS, standardise=False),
        label=LABEL,
        penalty=0.2,
        tolerance=1e-10,
    ),
    stages=[GroupStatistic("both_classes", f"min({LABEL}) < max({LABEL})", [])],
    finish={"probability": "if(both_classes, prediction[1], null)"},
)

# Any answer may contain free text, so all categorical columns are target-encoded.
_TARGET_ENCODING_KEYS = {f"{name}_rate": [name] for name in CATEGORICAL_COLUMNS}

# Early-stopping rows are excluded from both model fitting and target encoding to avoid leakage.
_EARLY_STOPPING_SPLIT = early_stopping_condition(["id"])

NETWORK_FOLDS = 3
NETWORK_MODEL = Model(
    NetworkClassifier(
        inputs=Inputs([*NUMERIC_COLUMNS, *_TARGET_ENCODING_KEYS]),
        label=LABEL,
        hidden=[16],
        rate=0.01,
        decay=0.1,
        step_rows=64,
        stop_on=_EARLY_STOPPING_SPLIT,
    ),
    encoders=[
        TargetEncoder(
            _TARGET_ENCODING_KEYS,
            f"if({_EARLY_STOPPING_SPLIT}, null, {LABEL})",
            Smoothed(20.0),
            NETWORK_FOLDS,
        )
    ],
    finish={"probability": "prediction[1]"},
)

TREE_FOLDS = 5
BOOSTED_TREES_MODEL = Model(
    BoostedTrees(
        inputs=Inputs(
            [
                *NUMERIC_COLUMNS,
                "study_satisfaction",
                "job_satisfaction",
                *_TARGET_ENCODING_KEYS,
            ],
            standardise=False,
            fill=False,
        ),
        label=LABEL,
        classes=2,
        depth=3,
        stop_on=_EARLY_STOPPING_SPLIT,
        patience=10,
    ),
    encoders=[
        TargetEncoder(
            _TARGET_ENCODING_KEYS,
            f"if({_EARLY_STOPPING_SPLIT}, null, {LABEL})",
            Smoothed(20.0),
            TREE_FOLDS,
        )
    ],
    finish={"probability": "prediction[1]"},
)


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's latest probabilities to the answers, dropping rows with a null prediction or label."""
    joined = read_latest_runs(spark, data_dir, TABLE).join(
        read_answers(spark, data_dir), "id"
    )
    return joined.filter(all_known("prediction", LABEL))


@job
def category_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each categorical column by the accuracy of predicting the majority class for each of its values."""
    return screening.purity(
        train_rows(read_answers(spark, data_dir)), CATEGORICAL_COLUMNS, LABEL
    )


@job
def threshold_scan(
    spark: SparkSession, data_dir: str, *, lowest: int = 20, highest: int = 40
) -> DataFrame:
    """Score each age threshold in an inclusive range to find the split that best separates the classes."""
    answers = train_rows(read_answers(spark, data_dir))
    return screening.scan_thresholds(answers, "age", LABEL, range(lowest, highest + 1))


@job
def binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, Matthews correlation, log loss and AUC for each stored classifier."""
    return metrics.binary_report(
        _read_labelled_predictions(spark, data_dir), "prediction", LABEL, ["model_name"]
    )


@job
def classifier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves and the optimal threshold for each stored classifier."""
    return metrics.threshold_curve(
        _read_labelled_predictions(spark, data_dir), "prediction", LABEL, ["model_name"]
    )


@job
def prefix_ensemble_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of averaging the top k stored classifiers for each k, to show where the gains plateau."""
    predictions = _read_labelled_predictions(spark, data_dir)
    return score_cumulative_ensembles(
        predictions, "id", "model_name", list_model_names(spark, data_dir, TABLE), LABEL
    )


@job
def error_feature_tests(
    spark: SparkSession, data_dir: str, *, model: str = "boost"
) -> DataFrame:
    """Run Mann-Whitney tests to find numeric features associated with a model's false positives and negatives."""
    error_flags = {
        "fp": F.expr(f"prediction > 0.5 AND {LABEL} = 0"),
        "fn": F.expr(f"prediction < 0.5 AND {LABEL} = 1"),
    }
    predictions = _read_labelled_predictions(spark, data_dir).filter(
        F.col("model_name") == model
    )
    return association.mann_whitney_tests(
        predictions, error_flags, NUMERIC_COLUMNS
    ).withColumnRenamed("flag", "error_kind")


@job
def uncertain_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile uncertain ensemble predictions (mean probability between 0.4 and 0.6) by profession."""
    profession = F.coalesce("profession", F.lit("Unknown")).alias("profession")
    mean_probability = round_even(F.avg("prediction"), BLEND_DECIMALS).alias(
        "probability"
    )
    ensemble = pin(
        _read_labelled_predictions(spark, data_dir)
        .groupBy("id", profession, LABEL)
        .agg(mean_probability)
        .drop("id")
    )
    return metrics.uncertainty_profile(ensemble, "probability", LABEL, "profession")


@job
def depression_stack_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a logistic stacking model over four stored classifiers, with their mean as a baseline."""
    workspace = Workspace(spark, out_dir)
    labels = train_rows(read_answers(spark, data_dir), LABEL).select(
        "id", LABEL, modulo_fold("id", 5).alias("fold")
    )
    train_df = (
        pivot_latest_runs(spark, data_dir, TABLE, BASE_MODELS)
        .dropna()
        .join(labels, "id")
    )
    predictor, prepared = META_MODEL.fit_splits(train_df, range(5))
    mean_probability = (add_all(map(F.col, BASE_MODELS)) / len(BASE_MODELS)).alias(
        "mean_probability"
    )
    predicted = F.expr("if(probability > 0.5, 1, 0) AS predicted")
    blended = predictor.predict_out_of_fold(prepared).select(
        "id", "fold", "probability", mean_probability, predicted, LABEL
    )
    oof_predictions = workspace.write("out_of_fold", blended)
    workspace.write(
        "fold_scores",
        oof_predictions.groupBy("fold").agg(
            accuracy(LABEL, "predicted").alias("accuracy")
        ),
    )
    grouped_weights = META_MODEL.learner.coefficients(spark, predictor.learned).groupBy(
        F.col("split").alias("fold"), "feature"
    )
    workspace.write(
        "fold_weights",
        grouped_weights.agg(F.expr("sum(if(output = 1, weight, -weight)) AS weight")),
    )
    return oof_predictions.drop(LABEL)


@job
def rate_by_quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate per decile of three numeric features to check for a linear trend."""
    answers = train_rows(read_answers(spark, data_dir), LABEL)
    columns = ["age", "cgpa", "work_hours"]
    melted = melt(
        QuantileBins(columns, 10).fit(answers).transform(answers), columns, [LABEL]
    )
    bins = melted.filter("value.number IS NOT NULL").groupBy(
        "column_name", F.col("value.number").alias("bin"), "value.midpoint"
    )
    return bins.agg(F.count("*").alias("n"), F.avg(LABEL).alias("rate"))


@job
def row_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests on each stored classifier's per-row log loss to find underused categorical features."""
    losses = _read_labelled_predictions(spark, data_dir).withColumn(
        "log_loss", metrics.cross_entropy(LABEL, "prediction")
    )
    tests = association.kruskal_tests(
        pin(losses.select("model_name", *CATEGORICAL_COLUMNS, "log_loss")),
        CATEGORICAL_COLUMNS,
        ["log_loss"],
        ["model_name"],
    )
    return tests.filter("n > 0").select(
        "model_name", "category_column", "n", "n_groups", "h_stat", "p_value"
    )


@job
def depression_network_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a small neural network on numeric and target-encoded categorical features."""
    workspace = Workspace(spark, out_dir)
    answers = read_answers(spark, data_dir)
    labelled = with_stratified_folds(
        train_rows(answers, LABEL), ["id"], [LABEL], NETWORK_FOLDS
    )
    experiment = Experiment(
        NETWORK_MODEL,
        range(NETWORK_FOLDS),
        ["id", LABEL, "probability"],
        lambda predictions: metrics.binary_report(
            predictions, "probability", LABEL, ["fold"]
        ),
    )
    result = experiment.run(workspace, labelled, filter_by_source(answers, "test"))
    workspace.write_csv(
        "submission", result.test_predictions.select("id", "probability")
    )
    return result.predictions.select("id", "fold", "probability")


@job
def boosted_fold_importances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate boosted trees with early stopping and report normalised gain importance per fold and overall."""
    workspace = Workspace(spark, out_dir)
    answers = read_answers(spark, data_dir)
    labelled = train_rows(answers, LABEL).withColumn(
        "fold", modulo_fold("id", TREE_FOLDS)
    )
    experiment = Experiment(
        BOOSTED_TREES_MODEL,
        distinct_values(labelled, "fold"),
        ["id", LABEL, "probability"],
        lambda predictions: metrics.roc_auc(
            predictions, "probability", LABEL, ["fold"]
        ),
        bagged=True,
    )
    result = experiment.run(workspace, labelled, filter_by_source(answers, "test"))
    rounds = store_boosting_report(result.predictor, workspace)
    importances = workspace.read("importances")
    means = pin(
        importances.groupBy("feature").agg(F.avg("importance").alias("mean_importance"))
    )
    ranked = Ordering(["negated", "feature"]).number(
        means.withColumn("negated", -F.col("mean_importance")), "position"
    )
    report = lookup_all(
        importances,
        [(ranked, ["feature"]), (rounds, ["fold"]), (result.fold_scores, ["fold"])],
    )
    return report.selectExpr(
        "fold",
        "feature",
        "importance",
        "mean_importance",
        "int(position) AS position",
        "best_round AS rounds",
        "auc",
    )
