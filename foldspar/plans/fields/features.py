"""Feature analysis and encoding of soil, crop and measurement columns for fertilizer prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.text import recode
from foldspar.operators import association
from foldspar.operators.aggregates import crosstab
from foldspar.operators.categories import Cross
from foldspar.operators.decomposition import DiscriminantProjection
from foldspar.operators.distances import distances_to_fitted
from foldspar.operators.encoders import FrequencyEncoder, OneHotEncoder, OrdinalEncoder
from foldspar.operators.fitted_samples import compare_with_fitted_sample
from foldspar.operators.materialize import distinct_values, pin
from foldspar.operators.reshape import melt
from foldspar.operators.scalers import Scale
from foldspar.operators.splits import modulo_fold
from foldspar.operators.stages import Parallel
from foldspar.operators.target_encoding import (
    TargetEncoder,
    VarianceRatio,
    explode_classes,
)
from foldspar.plans import job
from foldspar.plans.fields import LABEL, MEASUREMENTS, SUBGROUP, read_fields
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

ENCODING = Parallel(
    [
        Cross({"crop_soil": ["crop_type", "soil_type"]}),
        FrequencyEncoder({"crop_soil_count": ["crop_type", "soil_type"]}),
        OrdinalEncoder({"crop_code": "crop_type"}),
        OneHotEncoder({"soil_onehot": "soil_type"}, drop="first"),
        Scale({"temperature_minmax": "temperature"}, "minmax"),
        Scale({"humidity_standard": "humidity"}, "standard"),
        Scale({"nitrogen_robust": "nitrogen"}, "robust"),
    ]
)


@job
def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate crop by fertilizer with empty cells, margins, row/column/total shares and mean temperature."""
    crosstab_df = crosstab(
        train_rows(read_fields(spark, data_dir)),
        "crop_type",
        LABEL,
        {"mean_temperature": F.avg("temperature")},
    )
    return crosstab_df.select(
        recode("level", {"row": "crop", "column": LABEL}, F.col("level")).alias(
            "level"
        ),
        "crop_type",
        LABEL,
        "n",
        F.col("row_share").alias("share_of_crop"),
        F.col("column_share").alias("share_of_fertilizer"),
        F.col("share").alias("share_of_all"),
        "mean_temperature",
    )


@job
def subgroup_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of each measurement by fertilizer per soil-crop pair, as pooling could mask effects."""
    long_df = melt(
        train_rows(read_fields(spark, data_dir), *SUBGROUP),
        MEASUREMENTS,
        [*SUBGROUP, LABEL],
        "measure_column",
    )
    group_cols = [*SUBGROUP, "measure_column"]
    return association.one_way_anova(
        pin(association.class_moments(long_df, "value", LABEL, group_cols)), group_cols
    )


@job
def distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's distance from moment-matched normal and Poisson distributions."""
    return distances_to_fitted(train_rows(read_fields(spark, data_dir)), MEASUREMENTS)


@job
def fitted_sample_test(
    spark: SparkSession,
    data_dir: str,
    *,
    family: str = "poisson",
    repeats: int = 99,
    seed: int = 123
) -> DataFrame:
    """Test goodness of fit by comparing each measurement's frequencies with a sample from its fitted distribution."""
    fields = train_rows(read_fields(spark, data_dir))
    return compare_with_fitted_sample(fields, MEASUREMENTS, family, repeats, seed=seed)


@job
def configured_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the ``ENCODING`` encoders and scalers on the training set, save them and transform all sources."""
    workspace = Workspace(spark, out_dir)
    fields = read_fields(spark, data_dir)
    fitted = ENCODING.fit_stored(train_rows(fields), workspace, "encoding")
    workspace.write("feature_names", fitted.catalog(spark))
    return fitted.transform(fields).select("id", *ENCODING.lineage())


@job
def target_encode_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each soil-crop pair with the smoothed rate of every fertilizer class.

    Training rows are encoded out of fold; test rows use the full training set.
    """
    fields = read_fields(spark, data_dir)
    train_df = train_rows(fields, LABEL).withColumn("fold", modulo_fold("id", 5))
    combined_df = train_df.unionByName(
        filter_by_source(fields, "test"), allowMissingColumns=True
    )
    classes = distinct_values(train_df, LABEL)
    encoder = TargetEncoder(
        {"encoding": SUBGROUP}, "is_class", VarianceRatio(), folds=5
    )
    fitted = encoder.fit(explode_classes(train_df, LABEL, classes), by=["class"])
    return fitted.transform(explode_classes(combined_df, LABEL, classes)).select(
        "id", F.col("class").alias(LABEL), "encoding"
    )


@job
def discriminant_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the six measurements onto the top two linear discriminants (LDA) of the fertilizer classes."""
    fields = read_fields(spark, data_dir)
    output_cols = ["ld1", "ld2"]
    projection = DiscriminantProjection(MEASUREMENTS, LABEL, output_cols).fit(
        train_rows(fields)
    )
    return projection.transform(fields).select("id", *output_cols)
