"""Evaluation and blending of risk predictions saved by earlier experiments."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.operators import survival
from foldspar.operators.blending import blend_ranks
from foldspar.operators.joins import with_group_stats
from foldspar.operators.materialize import pin
from foldspar.plans import job
from foldspar.plans.transplants import EVENT, STRATUM, TIME, read_patients
from foldspar.sources.predictions import read_latest_runs, pivot_latest_runs

BLEND_WEIGHTS = {"boost": 0.4, "forest": 0.3, "net": 0.3}


def _read_risks_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest_runs(spark, data_dir, "transplants").join(
        read_patients(spark, data_dir), "id"
    )


@job
def stratified_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's concordance per race group, and a score that penalises differences between groups."""
    risks = _read_risks_with_outcomes(spark, data_dir).dropna(subset=STRATUM)
    concordance_df = pin(
        survival.concordance(risks, TIME, EVENT, "prediction", ["model_name", STRATUM])
    )
    return with_group_stats(
        concordance_df, ["model_name"], {"model_score": survival.equity_score()}
    )


@job
def pairwise_ranking_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's margin ranking loss over all comparable patient pairs."""
    return survival.margin_ranking_loss(
        _read_risks_with_outcomes(spark, data_dir),
        TIME,
        EVENT,
        "prediction",
        ["model_name"],
    )


@job
def risk_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend three risk models by rank, since only the ordering matters and their score scales differ."""
    risks = pin(
        pivot_latest_runs(spark, data_dir, "transplants", list(BLEND_WEIGHTS)).dropna()
    )
    rank_cols = [f"{model}_rank" for model in BLEND_WEIGHTS]
    return blend_ranks(risks, BLEND_WEIGHTS, "blend").selectExpr(
        "id AS row_id", *rank_cols, "blend"
    )
