"""Risk models evaluated by concordance index, stratified by race group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import weighted_sum
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.hooks import add_survival_targets
from foldspar.models.inputs import Inputs
from foldspar.models.learners import LeastSquares, Logistic
from foldspar.models.ranking import RankingNetwork
from foldspar.models.validation import Model
from foldspar.operators import survival
from foldspar.operators.blending import blend_ranks
from foldspar.operators.joins import join_and_coalesce
from foldspar.operators.metrics import cross_entropy
from foldspar.operators.reshape import melt
from foldspar.operators.splits import modulo_fold
from foldspar.plans import job
from foldspar.plans.transplants import (
    CATEGORIES,
    CONDITIONS,
    EVENT,
    MEASURES,
    STRATUM,
    TIME,
    read_patients,
)
from foldspar.session import map_concurrently
from foldspar.sources.saved import load_or_build
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

HORIZON_WEIGHTS = {25: 0.2, 50: 0.2, 75: 0.3, 95: 0.3}

# Trim and lowercase the categorical columns, and add null flags for the two frequently missing columns.
_NORMALISED_TEXT_COLUMNS = {
    f"{name}_text": f"lower(trim({name}))" for name in [*CATEGORIES, *CONDITIONS]
}
_MISSING_FLAGS = {
    f"{name}_missing": f"{name} IS NULL" for name in ("hla_match", "donor_age")
}
PATIENT_COLUMNS = _NORMALISED_TEXT_COLUMNS | _MISSING_FLAGS
PATIENT_INPUTS = Inputs([*MEASURES, *_MISSING_FLAGS], list(_NORMALISED_TEXT_COLUMNS))

# One regression per survival-curve target, fitted in the same pass.
RISK_MODEL = Model(
    LeastSquares(inputs=PATIENT_INPUTS, label="array(survival, -hazard)", ridge=30.0),
    derive=PATIENT_COLUMNS,
    finish={"survival_score": "prediction[0]", "hazard_score": "prediction[1]"},
)
SCORES = list(RISK_MODEL.finish)

RANKING_MODEL = Model(
    RankingNetwork(
        inputs=PATIENT_INPUTS,
        label=f"array({TIME}, {EVENT})",
        output="risk",
        embedded=[f"{name}_text" for name in CATEGORIES if name != "graft_type"],
        tolerance=0.02,
    ),
    derive=PATIENT_COLUMNS,
)


def _read_train_test(
    spark: SparkSession, data_dir: str, folds: int
) -> tuple[DataFrame, DataFrame]:
    patients = read_patients(spark, data_dir)
    return train_rows(patients, TIME, EVENT).withColumn(
        "fold", modulo_fold("id", folds)
    ), filter_by_source(patients, "test")


def _concordance_per_fold(predictions: DataFrame) -> DataFrame:
    scores = melt(
        predictions.dropna(subset=STRATUM),
        SCORES,
        ["fold", STRATUM, TIME, EVENT],
        "target",
    )
    concordance_df = survival.concordance(
        scores, TIME, EVENT, "value", ["fold", "target", STRATUM]
    )
    return concordance_df.groupBy("fold", "target").agg(
        survival.equity_score().alias("score")
    )


@job
def transplant_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit regressions to Kaplan-Meier survival and negated Nelson-Aalen hazard, and rank-average the predictions.

    Both curves are refitted on each of the ten training splits to prevent target leakage.
    """
    workspace = Workspace(spark, out_dir)
    columns = ["id", "src", STRATUM, TIME, EVENT, *SCORES]
    experiment = Experiment(
        RISK_MODEL,
        range(10),
        columns,
        _concordance_per_fold,
        [add_survival_targets(TIME, EVENT)],
    )
    result = experiment.run(workspace, *_read_train_test(spark, data_dir, 10))
    blended = blend_ranks(
        result.predictions, dict.fromkeys(SCORES, 0.5), "risk", by=["src"]
    )
    risks = blended.select("id", "src", "fold", *SCORES, "risk")
    workspace.write_csv(
        "submission", filter_by_source(risks, "test").select("id", "risk")
    )
    return risks


@job
def transplant_horizon_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict event probabilities at four time horizons and combine them into a weighted risk score.

    Each horizon runs as a separate experiment, so a restart skips those already completed.
    """
    workspace = Workspace(spark, out_dir)
    train_df, test_df = _read_train_test(spark, data_dir, 5)
    horizons = load_or_build(
        workspace,
        "horizons",
        lambda: survival.event_horizons(train_df, TIME, EVENT, HORIZON_WEIGHTS),
    )

    def run_experiment(percentile: int) -> DataFrame:
        probability_col = f"p{percentile}"
        label = survival.event_before_horizon(TIME, EVENT, horizons.get(percentile))
        learner = Logistic(inputs=PATIENT_INPUTS, label="label", penalty=20.0)
        model = Model(
            learner, derive=PATIENT_COLUMNS, finish={probability_col: "prediction[1]"}
        )
        scorer = per_fold_scorer(
            log_loss=F.avg(cross_entropy("label", probability_col))
        )
        experiment = Experiment(
            model, range(5), ["id", "label", probability_col], scorer
        )
        horizon_workspace = workspace / f"horizon_{percentile}"
        predictions = experiment.run(
            horizon_workspace, train_df.withColumn("label", label), test_df
        ).predictions
        horizon_workspace.write_facts(
            "horizon", percent=percentile, months=horizons.get(percentile)
        )
        return predictions.select(
            "id", F.coalesce("fold", F.lit(-1)).alias("fold"), probability_col
        )

    joined_df = join_and_coalesce(
        map_concurrently(spark, run_experiment, HORIZON_WEIGHTS),
        ["id", "fold"],
        "inner",
    )
    risk = weighted_sum(
        {f"p{percentile}": weight for percentile, weight in HORIZON_WEIGHTS.items()}
    )
    risks = joined_df.withColumns({"fold": F.nullif("fold", F.lit(-1)), "risk": risk})
    workspace.write_csv("submission", risks.filter("fold IS NULL").select("id", "risk"))
    return risks


@job
def transplant_ranking_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score patient risk with a pairwise ranking network, using a 10% holdout.

    Saves per-race-group concordance and the equity score (mean minus spread) for the training and holdout sets.
    """
    workspace = Workspace(spark, out_dir)
    df = train_rows(read_patients(spark, data_dir), TIME, EVENT).withColumn(
        "held_out", modulo_fold("id", 10) == 0
    )
    predictor = RANKING_MODEL.fit_stored(
        df.filter("NOT held_out"), workspace, "predictor"
    )
    risks = workspace.write(
        "risks",
        predictor.predict(df).select("id", "held_out", "risk", STRATUM, TIME, EVENT),
    )
    concordance_df = survival.concordance(
        risks.dropna(subset=STRATUM), TIME, EVENT, "risk", ["held_out", STRATUM]
    )
    concordance_df = workspace.write("concordance", concordance_df)
    workspace.write(
        "scores",
        concordance_df.groupBy("held_out").agg(survival.equity_score().alias("score")),
    )
    return risks.select("id", "held_out", "risk")
