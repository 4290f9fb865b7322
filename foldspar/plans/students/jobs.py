"""CSV profiling, typed ingestion and outcome prediction for student records."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from foldspar.functions.statistics import accuracy
from foldspar.functions.text import parse_digits
from foldspar.functions.vectors import argmax, label_position, mean_vector, top_labels
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.inputs import Inputs
from foldspar.models.learners import GaussianClassifier, Logistic
from foldspar.models.validation import Model
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.operators.splits import modulo_fold
from foldspar.operators.target_encoding import Smoothed, class_rate_encoders
from foldspar.plans import job
from foldspar.session import map_concurrently
from foldspar.sources import csv_files
from foldspar.sources.catalog import (
    infer_schema_from_catalog,
    catalog_variables,
    fill_missing_headers,
)
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace

REGISTER_SCHEMA = """
    id bigint, marital_status tinyint, application_mode tinyint, course smallint, daytime_attendance tinyint,
    admission_grade float, age_at_enrollment tinyint, units_approved float, tuition_owed int,
    growth_rate float, home_town string, target string"""

OUTCOMES = ["Finished", "Left", "Studying"]

# Low-cardinality categorical columns. Their numeric values are codebook codes, not measurements.
CODED_COLUMNS = ["Marital_status", "Application_mode", "Course", "Daytime_attendance"]


@job
def profile_folder(
    spark: SparkSession,
    paths: str | Sequence[str],
    out_dir: str | None = None,
    *,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Profile a directory or list of CSV files and save each column's narrowest type, unless set in ``types``."""
    return csv_files.infer_and_save_schema(
        csv_files.read_lines(spark, paths), Workspace(spark, out_dir), types
    )


@job
def ingest_folder(
    spark: SparkSession, paths: str | Sequence[str], out_dir: str | None = None
) -> DataFrame:
    """Convert a directory or list of student CSV files to typed Parquet, quarantining bad lines with a reason."""
    lines = csv_files.read_lines(spark, paths)
    return csv_files.convert_to_parquet(
        lines, StructType.fromDDL(REGISTER_SCHEMA), Workspace(spark, out_dir)
    )


@job
def csv_family_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the files in the ``csv_lines`` table and infer the narrowest type for each column."""
    return csv_files.infer_and_save_schema(
        read_table(spark, data_dir, "csv_lines"), Workspace(spark, out_dir)
    )


@job
def csv_typed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the files in the ``csv_lines`` table to one typed table, regardless of their layouts."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_files.convert_to_parquet(
        lines, StructType.fromDDL(REGISTER_SCHEMA), Workspace(spark, out_dir)
    )


@job
def codebook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each coded variable's codes with labels and usage counts to find undocumented and unused codes."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_files.count_code_usage(lines, csv_files.read_codebook(lines))


def _store_catalog(
    lines: DataFrame, workspace: Workspace, limit: int, text_columns: Sequence[str]
) -> DataFrame:
    catalog = workspace.write(
        "catalog", catalog_variables(fill_missing_headers(lines), limit, text_columns)
    )
    workspace.write_facts("schema", **infer_schema_from_catalog(catalog).jsonValue())
    return catalog


@job
def variable_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    category_limit: int = 20,
    text_columns: Sequence[str] = (),
) -> DataFrame:
    """Profile and classify each variable of the files in ``csv_lines``, and save a schema for later reads."""
    lines = read_table(spark, data_dir, "csv_lines")
    return _store_catalog(
        lines, Workspace(spark, out_dir), category_limit, text_columns
    )


@job
def catalog_folder(
    spark: SparkSession,
    paths: str | Sequence[str],
    out_dir: str | None = None,
    *,
    headerless: Sequence[str] = (),
    category_limit: int = 20,
    text_columns: Sequence[str] = (),
) -> DataFrame:
    """Profile and classify each variable in a directory of CSV files. ``headerless`` files use the train header."""
    lines = csv_files.read_lines(spark, paths)
    lines = lines.withColumn(
        "line_no", F.col("line_no") + F.col("file_name").isin(*headerless).cast("int")
    )
    return _store_catalog(
        lines, Workspace(spark, out_dir), category_limit, text_columns
    )


def _read_students(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, list[StructField]]:
    """Parse lines with the schema inferred across all files, and return the valid rows and the feature fields."""
    if not workspace.latest("csv_profile"):
        csv_files.infer_and_save_schema(lines, workspace)
    non_feature_cols = ("id", "Target")
    features = [
        field
        for field in csv_files.load_inferred_schema(workspace)
        if field.name not in non_feature_cols
    ]
    schema = StructType(
        [*features, *(StructField(name, StringType()) for name in non_feature_cols)]
    )
    students = pin(
        csv_files.read_typed(lines, schema).drop("line_text", "absent")
    ).filter("problem IS NULL")
    return students, features


@job
def student_outcome_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict whether a student graduates, drops out or stays enrolled by averaging two classifiers.

    Training rows get out-of-fold predictions, with folds assigned by id modulo 5. Test rows are scored after a refit.
    Each classifier saves its own probabilities, so a restart skips any that has already completed.
    """
    workspace = Workspace(spark, out_dir)
    lines = read_table(spark, data_dir, "csv_lines").filter(
        F.col("file_name").rlike("^(train|test)_")
    )
    comma_delimited_files = lines.filter(
        "line_no = 1 AND NOT contains(line_text, ';')"
    ).select("file_name")
    students, features = _read_students(
        lookup(lines, comma_delimited_files, ["file_name"], "left_semi"), workspace
    )
    fold = modulo_fold(parse_digits("id", data_type="decimal(38, 0)"), 5)
    train_df = students.withColumns(
        {"fold": fold, "outcome": label_position("Target", OUTCOMES)}
    )
    train_df = pin(
        train_df.filter(
            "startswith(file_name, 'train_') AND fold IS NOT NULL AND outcome IS NOT NULL"
        )
    )
    test_df = students.filter("startswith(file_name, 'test_')")

    coded = [field.name for field in features if field.name in CODED_COLUMNS]
    numeric = [
        field.name
        for field in features
        if isinstance(field.dataType, NumericType) and field.name not in coded
    ]
    encoder_keys = {
        f"{field.name}_rate": [field.name]
        for field in features
        if field.name not in (*numeric, *coded)
    }
    # Omit the last class, since its rate is determined by the others.
    encoders = class_rate_encoders(
        encoder_keys, "outcome", len(OUTCOMES) - 1, Smoothed(20.0), 5
    )
    inputs = Inputs(
        [*numeric, *(name for encoder in encoders for name in encoder.keys)], coded
    )

    key_cols = ["file_name", "line_no", "id"]
    learners = {
        "logistic": Logistic(
            inputs=inputs, label="outcome", classes=len(OUTCOMES), penalty=10.0
        ),
        "discriminant": GaussianClassifier(
            inputs=inputs, label="outcome", classes=len(OUTCOMES), shrinkage=0.05
        ),
    }

    def run_experiment(name: str) -> DataFrame:
        scorer = per_fold_scorer(accuracy=accuracy("outcome", argmax("prediction")))
        model = Model(learners[name], encoders=encoders)
        experiment = Experiment(
            model, range(5), [*key_cols, "outcome", "prediction"], scorer
        )
        return experiment.run(workspace / name, train_df, test_df).predictions

    predictions = reduce(
        DataFrame.unionByName, map_concurrently(spark, run_experiment, learners)
    )
    blend = predictions.groupBy(*key_cols, "fold").agg(
        mean_vector("prediction", len(OUTCOMES)).alias("probabilities")
    )
    blend = blend.withColumn("predicted", top_labels("probabilities", OUTCOMES, 1)[0])
    workspace.write_csv(
        "submission", blend.filter("fold IS NULL").select("id", "predicted")
    )
    return blend.drop("id")
