"""Model features and targets derived from raw patient records."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.operators import survival
from foldspar.operators.categories import MergeRare, UnseenToFirst
from foldspar.operators.imputers import Impute
from foldspar.operators.projections import Derive, LowerCase, MissingFlags, Ternary
from foldspar.operators.stages import Chain, Parallel, output_column_mapping
from foldspar.plans import job
from foldspar.plans.transplants import (
    CATEGORIES,
    CONDITIONS,
    EVENT,
    TIME,
    read_patients,
)
from foldspar.sources.tables import train_rows
from foldspar.sources.workspace import Workspace

HORIZON_PERCENTS = [25, 50, 75, 95]

_MISSING_FLAGS = output_column_mapping(
    [*CONDITIONS, "hla_match", "donor_age"], suffix="_na"
)
_SCORES = ["comorbidity_score", "karnofsky_score", "hla_match"]
_CONFORMED_COLUMNS = ["dri_score", "conditioning", "donor_related"]

PREPARATION = Chain(
    [
        LowerCase(CATEGORIES),
        MissingFlags(_MISSING_FLAGS),
        Ternary(CONDITIONS),
        Derive({"graft_type": "int(graft_type <=> 'bone marrow')"}),
        Parallel(
            [
                Impute(_SCORES, "mode"),
                Impute(["donor_age"], "mean"),
                MergeRare(_CONFORMED_COLUMNS, rare="na", missing="na"),
                UnseenToFirst(["prim_disease"], first_by="id"),
            ]
        ),
    ]
)


@job
def transplant_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode patient features, flag and impute nulls, and align categories with the training set."""
    patients = read_patients(spark, data_dir)
    fitted = PREPARATION.fit_stored(
        train_rows(patients), Workspace(spark, out_dir), "preparation"
    )
    return fitted.transform(patients).select(
        "id",
        *CONDITIONS,
        *_MISSING_FLAGS,
        "graft_type",
        *_SCORES,
        "donor_age",
        *_CONFORMED_COLUMNS,
        "prim_disease"
    )


@job
def survival_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate survival curves at each patient's observed time so a standard regressor can fit censored outcomes."""
    patients = train_rows(read_patients(spark, data_dir), TIME, EVENT)
    return survival.with_survival_targets(patients, TIME, EVENT).select(
        "id", "at_risk", "survival", "neg_hazard"
    )


@job
def horizon_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build binary event labels at four time horizons, excluding patients censored before each horizon."""
    patients = train_rows(read_patients(spark, data_dir), TIME, EVENT)
    horizons = survival.event_horizons(patients, TIME, EVENT, HORIZON_PERCENTS)
    return survival.build_horizon_labels(patients, TIME, EVENT, horizons).select(
        "pct", "id", "horizon", "label"
    )
