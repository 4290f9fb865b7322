"""Data cleaning for typos, misplaced values and missing answers in the wellbeing survey."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import bin_index
from foldspar.functions.text import extract_numbers
from foldspar.functions.vectors import vector_sum
from foldspar.operators.categories import MergeRare
from foldspar.operators.imputers import ConditionalImpute, Impute, NullPatternOdds
from foldspar.operators.profile import compare_domains
from foldspar.operators.stages import Parallel
from foldspar.plans import job
from foldspar.plans.wellbeing import read_answers
from foldspar.session import run_concurrently
from foldspar.sources.tables import train_rows, union_sources
from foldspar.sources.workspace import Workspace

NOISE_CATEGORY = "Noise"
STUDY_QUESTIONS = ["academic_pressure", "study_satisfaction", "cgpa"]
WORK_QUESTIONS = ["work_pressure", "job_satisfaction"]

# Maps alternative diet answers to the two canonical values.
DIET_ALIASES = {
    "Yes": "Healthy",
    "More Healthy": "Healthy",
    "No": "Unhealthy",
    "Less Healthy": "Unhealthy",
}

# Canonical sleep duration categories and their exclusive upper bounds in hours.
SLEEP_BANDS = {"Under 5 hours": 5, "5-6 hours": 7, "7-8 hours": 8, "Over 8 hours": 20}


@dataclass(frozen=True)
class SleepDurationNormaliser(MergeRare):
    """Map rare sleep duration values to canonical categories by parsing the numbers they contain."""

    def replacement(self, name: str) -> Column:
        numbers = extract_numbers(name)
        # A descending pair such as "10-6" denotes clock times rather than a range of durations.
        is_clock_range = (F.array_size(numbers) == 2) & (
            F.get(numbers, 0) > F.get(numbers, 1)
        )
        hours = F.when(is_clock_range, 8.0).otherwise(
            F.try_divide(vector_sum(numbers), F.array_size(numbers))
        )
        band = F.get(
            F.lit(list(SLEEP_BANDS)),
            bin_index(hours, list(SLEEP_BANDS.values()), closed="left"),
        )
        return F.coalesce(band, F.lit(self.rare))


CATEGORY_CLEANER = Parallel(
    [
        MergeRare(["city"], 10, rare=NOISE_CATEGORY, missing=NOISE_CATEGORY),
        MergeRare(["profession"], 10, rare=NOISE_CATEGORY, missing="Unknown"),
        MergeRare(
            ["dietary_habits"],
            10,
            rare=NOISE_CATEGORY,
            missing=NOISE_CATEGORY,
            aliases=DIET_ALIASES,
        ),
        SleepDurationNormaliser(
            ["sleep_duration"], 20, rare=NOISE_CATEGORY, missing=NOISE_CATEGORY
        ),
    ]
)

SUBGROUP_IMPUTER = Parallel(
    [
        ConditionalImpute(
            {
                "academic_pressure": ["study_satisfaction"],
                "study_satisfaction": ["academic_pressure"],
                "work_pressure": ["job_satisfaction"],
                "job_satisfaction": ["work_pressure"],
            }
        ),
        ConditionalImpute(
            {"cgpa": ["academic_pressure", "study_satisfaction"]}, "mean"
        ),
    ]
)


@job
def repair_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge rare values in four free-text columns, using frequencies from train and test combined.

    Writes the mappings, the repaired table, and the test-only values before and after cleaning.
    """
    workspace = Workspace(spark, out_dir)
    answers = read_answers(spark, data_dir)
    columns = list(CATEGORY_CLEANER.lineage())
    cleaner = CATEGORY_CLEANER.fit_stored(answers, workspace, "category_repair")
    repaired = workspace.write("repaired", cleaner.transform(answers))
    domains = union_sources(
        {
            "before": compare_domains(answers, columns),
            "after": compare_domains(repaired, columns),
        },
        "stage",
    )
    workspace.write(
        "test_only_values",
        domains.filter("side = 'test_only'").select(
            "stage", "column_name", "value", "test_n"
        ),
    )
    return repaired.select("id", *columns)


@job
def repair_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer student status from the pattern of missing answers and update the profession to match."""
    answers = read_answers(spark, data_dir)
    odds_estimator = NullPatternOdds(
        [*STUDY_QUESTIONS, *WORK_QUESTIONS], "occupation", "Student", "Worker"
    )
    profession_expr = """CASE WHEN log_odds >= 0 THEN 'Student'
        WHEN log_odds < 0 THEN coalesce(nullif(profession, 'Student'), 'Unknown') END AS profession_fixed"""
    scored = odds_estimator.fit(train_rows(answers)).transform(answers)
    return scored.selectExpr(
        "id", "log_odds", "log_odds >= 0 AS is_student", profession_expr
    )


@job
def impute_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing answers from respondents with the same student status and matching related answers.

    Questions that do not apply to the respondent are set to 0.
    """
    answers = read_answers(spark, data_dir).withColumn(
        "is_student", F.col("occupation").eqNullSafe("Student")
    )
    workspace = Workspace(spark, out_dir)
    subgroup_imputer, global_imputer = run_concurrently(
        spark,
        lambda: SUBGROUP_IMPUTER.fit_stored(
            train_rows(answers), workspace, "subgroup_fills", by=["is_student"]
        ),
        lambda: Impute(["financial_stress"], "mode").fit_stored(
            train_rows(answers), workspace, "overall_fills"
        ),
    )
    return global_imputer.transform(subgroup_imputer.transform(answers)).selectExpr(
        "id",
        *[f"if(is_student, {name}, 0) AS {name}" for name in STUDY_QUESTIONS],
        *[f"if(is_student, 0, {name}) AS {name}" for name in WORK_QUESTIONS],
        "financial_stress",
    )
