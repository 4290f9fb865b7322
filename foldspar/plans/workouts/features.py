"""Feature engineering, feature selection and target cleaning for the workouts dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions import polynomial
from foldspar.functions.numeric import all_of, clip, round_even
from foldspar.operators import aggregates, selection
from foldspar.operators.materialize import create_small_dataframe
from foldspar.operators.ordering import Ordering
from foldspar.operators.profile import profile_duplicates
from foldspar.operators.registry import FeatureRegistry, Step
from foldspar.operators.scalers import Scale
from foldspar.operators.series import clip_to_rolling_band
from foldspar.operators.splits import modulo_fold
from foldspar.plans import job
from foldspar.plans.workouts import (
    INPUT_COLUMNS,
    LOG_TARGET,
    read_labelled_workouts,
    read_workouts,
)
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

# The 99.9th percentile of the standard normal distribution.
Z_SCORE_P999 = 3.090232

FEATURE_FAMILIES = {
    "reciprocals": polynomial.reciprocals(INPUT_COLUMNS),
    "logs": polynomial.logs(INPUT_COLUMNS),
    "inverse_roots": polynomial.inverse_roots(INPUT_COLUMNS),
    "products2": polynomial.product_terms(INPUT_COLUMNS, 2),
    "products3": polynomial.product_terms(INPUT_COLUMNS, 3),
    "ratios": polynomial.ratios(INPUT_COLUMNS),
    "product_ratios": polynomial.product_ratios(INPUT_COLUMNS),
    "ratio_products": polynomial.ratio_products(INPUT_COLUMNS),
    "root_ratios": polynomial.root_ratios(INPUT_COLUMNS),
    "by_sex": polynomial.category_interaction_terms(
        INPUT_COLUMNS, "sex = 'male'", "male"
    ),
}
PAIRWISE_FEATURES = polynomial.identity_terms(INPUT_COLUMNS) | polynomial.product_terms(
    INPUT_COLUMNS, 2, powers=False
)

FEATURE_STEPS = [
    Step(
        "effort",
        "try_divide(strain, bmi)",
        ["strain", "bmi"],
        "strain for the size of the body",
    ),
    Step(
        "bmi",
        "try_divide(weight, pow(height / 100, 2))",
        ["weight", "height"],
        "body mass index",
    ),
    Step(
        "strain",
        "duration * heart_rate",
        ["duration", "heart_rate"],
        "heartbeats in the session",
    ),
    Step(
        "pace",
        "try_divide(distance, duration)",
        ["distance", "duration"],
        "for feeds that measure distance",
    ),
    Step("pace_log", "ln(pace)", ["pace"]),
    Step(
        "heat", "body_temp - 37", ["body_temp"], "degrees above the resting temperature"
    ),
]
RETIRED_STEPS = ["heat"]


@job
def feature_registry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and run the stored feature registry, and return its column catalog.

    Steps with missing input columns are reported as unresolved and do not block the others.
    """
    workspace = Workspace(spark, out_dir)
    registry = FeatureRegistry.load_or_create(workspace)
    for step in FEATURE_STEPS:
        registry.add(step)
    for name in RETIRED_STEPS:
        registry.remove(name)
    registry.save(workspace)

    saved_registry = FeatureRegistry.load_or_create(workspace)
    features = workspace.write(
        "features", saved_registry.run(read_workouts(spark, data_dir))
    )
    return workspace.write("catalog", saved_registry.catalog(features)).drop(
        "source_step", "expression"
    )


@job
def polynomial_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate 353 products, ratios and roots of the six inputs as one array per family, and write their names."""
    records = [
        (family, index, *term)
        for family, terms in FEATURE_FAMILIES.items()
        for index, term in enumerate(terms.items())
    ]
    feature_names = create_small_dataframe(
        spark, records, "family string, position int, feature string, expression string"
    )
    Workspace(spark, out_dir).write("feature_names", feature_names)
    return read_workouts(spark, data_dir).select(
        "id", *polynomial.term_arrays(FEATURE_FAMILIES)
    )


@job
def duplicate_input_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the minimum-calorie rows among training rows with identical features, treating the rest as noise."""
    filtered = aggregates.keep_group_minimum(
        train_rows(read_workouts(spark, data_dir), "calories"),
        ["sex", *INPUT_COLUMNS],
        "calories",
    )
    return filtered.select("id", "calories", "group_size", "dropped")


@job
def rolling_outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip calorie outliers using a 300-row rolling window ordered by duration times heart rate."""
    workouts = filter_by_source(read_labelled_workouts(spark, data_dir), "train", "org")
    efforts = workouts.selectExpr(
        "id", LOG_TARGET, "duration * heart_rate AS effort"
    ).filter("effort IS NOT NULL")
    clipped = clip_to_rolling_band(
        efforts, Ordering(["effort", "id"]), LOG_TARGET, 150, 149, Z_SCORE_P999
    )
    calories = round_even(F.expm1("clipped")).cast("bigint").alias("clipped_calories")
    return clipped.select("id", "lower_bound", "upper_bound", "clipped", calories)


@job
def group_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the log target within nested duration, age and sex groups to expose unexplained variation."""
    workouts = train_rows(read_labelled_workouts(spark, data_dir)).withColumn(
        "age", clip("age", 0.0, 65.0)
    )
    groupings = {
        "z_duration": ["duration"],
        "z_age": ["duration", "age"],
        "z_sex": ["duration", "age", "sex"],
    }
    return aggregates.group_zscores(workouts, LOG_TARGET, groupings).select(
        "id", *groupings
    )


@job
def stepwise_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run floating stepwise selection over raw, log and product features on a 20% holdout; return one row per step."""
    candidates = PAIRWISE_FEATURES | polynomial.logs(INPUT_COLUMNS)
    workouts = train_rows(read_labelled_workouts(spark, data_dir)).filter(
        all_of(F.col(name) > 0 for name in INPUT_COLUMNS)
    )
    features_df = workouts.select(
        "id", LOG_TARGET, *polynomial.term_columns(candidates)
    )
    steps = selection.select_stepwise(
        features_df, list(candidates), LOG_TARGET, modulo_fold("id", 5), held_out=[0]
    )
    Workspace(spark, out_dir).write_facts(
        "selected", features=sorted(steps[-1].selected) if steps else []
    )
    records = [
        (step_no, step.action, step.feature, step.error)
        for step_no, step in enumerate(steps, 1)
    ]
    return create_small_dataframe(
        spark, records, "step int, action string, feature string, rmse double"
    )


@job
def collinearity_elimination(
    spark: SparkSession, data_dir: str, *, max_r2: float = 0.99
) -> DataFrame:
    """Drop collinear raw and product features until none has an R-squared above ``max_r2`` against the others."""
    features_df = train_rows(read_workouts(spark, data_dir), *INPUT_COLUMNS).select(
        *polynomial.term_columns(PAIRWISE_FEATURES)
    )
    return selection.eliminate_collinear(features_df, list(PAIRWISE_FEATURES), max_r2)


@job
def coefficient_stability(
    spark: SparkSession, data_dir: str, *, drop: int = 8
) -> DataFrame:
    """Flag the ``drop`` standardised inputs or products whose coefficients vary most across folds."""
    workouts = train_rows(read_labelled_workouts(spark, data_dir), *INPUT_COLUMNS)
    scaled = Scale(INPUT_COLUMNS).fit(workouts).transform(workouts)
    features_df = scaled.select(
        modulo_fold("id", 5).alias("fold"),
        LOG_TARGET,
        *polynomial.term_columns(PAIRWISE_FEATURES)
    )
    return selection.prune_unstable(
        features_df, list(PAIRWISE_FEATURES), LOG_TARGET, "fold", folds=5, drop=drop
    )


@job
def duplicate_input_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile training rows with identical features but different calories, a source of irreducible error."""
    return profile_duplicates(
        train_rows(read_workouts(spark, data_dir), "calories"),
        ["sex", *INPUT_COLUMNS],
        "calories",
    )
