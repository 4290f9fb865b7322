"""Cross-validation scheme comparison and feature subset search for the rainfall model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.models.hooks import only_earlier_folds
from foldspar.models.inputs import Inputs
from foldspar.models.learners import Logistic
from foldspar.models.validation import Hook, Model
from foldspar.models.wrappers import SubsetScorer
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.metrics import binary_report
from foldspar.operators.splits import (
    DEFAULT_SEED,
    with_group_folds,
    with_stratified_folds,
    with_time_folds,
)
from foldspar.operators.subset_search import search_subsets
from foldspar.plans import job
from foldspar.plans.weather.jobs import (
    CANDIDATES,
    KEYS,
    READINGS,
    YEAR,
    read_days,
    scaled_candidates,
)
from foldspar.session import map_concurrently
from foldspar.sources.tables import train_rows, union_sources

RAINFALL_MODEL = Model(
    Logistic(inputs=Inputs(READINGS), label="rainfall", tolerance=1e-6),
    finish={"probability": "prediction[1]"},
)


@job
def rain_validation_schemes(
    spark: SparkSession, data_dir: str, *, folds: int = 4
) -> DataFrame:
    """Evaluate the rainfall model with ``shuffled``, ``whole_years`` (grouped) and ``forward`` (walk-forward) folds.

    Daily readings are autocorrelated, so shuffled folds may overestimate forecast performance.
    """
    days = pin(
        train_rows(read_days(spark, data_dir), "rainfall").withColumn(
            "year", F.expr(f"day_no DIV {YEAR}")
        )
    )
    schemes = {
        "shuffled": (with_stratified_folds(days, KEYS, ["rainfall"], folds), []),
        "whole_years": (with_group_folds(days, "year", folds), []),
        "forward": (with_time_folds(days, "day_no", folds), [only_earlier_folds]),
    }

    def cross_validate(scheme: tuple[DataFrame, list[Hook]]) -> DataFrame:
        df, hooks = scheme
        predictor, prepared_df = RAINFALL_MODEL.fit_splits(df, range(folds), hooks)
        predictions = pin(
            predictor.predict_out_of_fold(prepared_df).select(
                "fold", "rainfall", "probability"
            )
        )
        return binary_report(predictions, "probability", "rainfall", ["fold"])

    reports = dict(
        zip(
            schemes,
            map_concurrently(spark, cross_validate, schemes.values()),
            strict=True,
        )
    )
    return union_sources(reports, "scheme").selectExpr(
        "scheme", "fold", "tp + fp + fn + tn AS n", "log_loss", "auc"
    )


@job
def rain_subset_trials(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = 300,
    family: str = "logistic",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate ``trials`` rainfall feature subsets, biasing sampling towards the best subsets so far.

    Returns one row per ``trial`` with its ``features`` and out-of-fold ``auc``. ``is_best`` marks the trial with
    the highest AUC, with ties broken by earliest trial.
    """
    scorer = SubsetScorer(scaled_candidates(spark, data_dir), CANDIDATES, "rainfall")

    def score_subsets(subsets: list[frozenset[str]]) -> list[float]:
        return scorer([((family,), subset) for subset in subsets])

    errors = (
        search_subsets(CANDIDATES, score_subsets, trials, wave=50, seed=seed)
        if scorer.classes
        else {}
    )
    best = min(errors, key=errors.get, default=None)
    records = [
        (trial, sorted(subset), 1 - errors[subset], subset == best)
        for trial, subset in enumerate(errors, 1)
    ]
    return create_small_dataframe(
        spark, records, "trial int, features array<string>, auc double, is_best boolean"
    )
