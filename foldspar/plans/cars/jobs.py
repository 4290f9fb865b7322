"""Parsing, cleaning, imputation and price prediction jobs for car listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.statistics import rmse, rmsle
from foldspar.functions.text import parse_digits
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.imputation import ChainedImpute
from foldspar.models.inputs import Inputs
from foldspar.models.learners import LeastSquares
from foldspar.models.tree_imputation import TreeImpute
from foldspar.models.validation import Model
from foldspar.operators.aggregates import (
    describe_groups,
    keep_most_frequent,
    value_counts,
)
from foldspar.operators.association import class_moments, one_way_anova
from foldspar.operators.categories import (
    PrefixGroups,
    MostFrequentParent,
    spelling_clusters,
)
from foldspar.operators.decomposition import OneHotSvd
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, spread
from foldspar.operators.reshape import melt
from foldspar.operators.splits import modulo_fold
from foldspar.operators.stages import Chain
from foldspar.operators.target_encoding import Smoothed, TargetEncoder
from foldspar.plans import job
from foldspar.plans.cars.parsing import parse_listings
from foldspar.sources.tables import filter_by_source, read_table, train_rows
from foldspar.sources.workspace import Workspace

PRICE_FOLDS = 3

NAME_REPAIR = Chain(
    [
        PrefixGroups("model_name", "model_group"),
        MostFrequentParent("brand", "model_group", "brand_fixed"),
    ]
)

ENGINE_IMPUTER = ChainedImpute(
    numeric=["hp", "displacement"],
    categorical=["fuel_type"],
    given=["model_name", "transmission"],
    row_id="id",
    validate={"hp": "id % 10 = 0"},
)

_PRICE_ENCODING_KEYS = {
    f"by_{name}": [name]
    for name in ("make", "family", "model_name", "engine_type", "ext_col", "int_col")
}

# Train on log prices so that a few outliers or placeholder prices do not dominate the fit.
_LOG_PRICE = "ln(if(price_value < 100, 100, price_value))"

PRICE_MODEL = Model(
    LeastSquares(
        inputs=Inputs(
            [
                "model_year",
                "log_miles",
                "capped_miles",
                "log_hp",
                "displacement",
                "speed",
                "has_title",
                *_PRICE_ENCODING_KEYS,
            ],
            ["fuel_type", "gearbox", "accident"],
        ),
        label=_LOG_PRICE,
        ridge=10.0,
    ),
    derive={
        "log_miles": "log1p(miles)",
        "capped_miles": "if(miles > 400000, 400000, miles)",
        "log_hp": "ln(hp)",
        "make": "lower(trim(brand))",
        "family": "substring_index(lower(trim(model_name)), ' ', 1)",
    },
    encoders=[
        TargetEncoder(_PRICE_ENCODING_KEYS, _LOG_PRICE, Smoothed(5.0), PRICE_FOLDS)
    ],
    # The largest valid price is about e**21; the cap prevents overflow on extreme inputs.
    finish={"prediction": "exp(if(prediction > 21, 21, prediction))"},
)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


@job
def car_listing_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse listings from all sources, normalising their number formats, and write them with one typed schema."""
    listings = read_listings(spark, data_dir)
    parsed = Workspace(spark, out_dir).write(
        "parsed", parse_listings(spread(listings)), partition_by=["src"]
    )
    return parsed.drop(*[name for name in listings.columns if name != "id"])


@job
def car_name_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group model names by common word prefix, and replace each brand with the most frequent one in its group."""
    workspace = Workspace(spark, out_dir)
    listings = read_listings(spark, data_dir)
    fitted = NAME_REPAIR.fit_stored(listings, workspace, "name_repair")
    repaired = workspace.write("repaired", fitted.transform(listings))
    return repaired.selectExpr(
        "id", "model_group", "brand_fixed", "NOT brand_fixed <=> brand AS changed"
    )


@job
def car_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand, model, transmission and colour to its most frequent spelling, ignoring word order and case."""
    melted = melt(
        read_listings(spark, data_dir),
        ["brand", "model_name", "transmission", "ext_col", "int_col"],
    )
    return spelling_clusters(melted, "value", ["column_name"])


@job
def modal_profile_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of price by colour within the most frequent combination of brand, model and fuel type.

    Only colours with more than ten listings are included in the test.
    """
    group_cols = ["brand", "model_name", "fuel_type"]
    labelled = train_rows(
        read_listings(spark, data_dir).withColumn("price", parse_digits("price")),
        *group_cols,
        "price",
    )
    melted = melt(
        keep_most_frequent(labelled, group_cols),
        ["ext_col", "int_col"],
        ["price"],
        value="colour",
    )
    moments = pin(
        class_moments(melted, "price", "colour", ["column_name"]).withColumn(
            "tested", F.col("n") > 10
        )
    )
    anova = one_way_anova(moments.filter("tested"), ["column_name"]).select(
        "column_name", "f_stat"
    )
    return lookup(moments, anova, ["column_name"]).selectExpr(
        "column_name", "colour", "n", "mean AS mean_price", "tested", "f_stat"
    )


@job
def truncated_svd_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce six categorical columns with thousands of values to three numeric features using truncated SVD."""
    listings = read_listings(spark, data_dir)
    output_cols = ["svd1", "svd2", "svd3"]
    svd = OneHotSvd(
        ["brand", "model_name", "fuel_type", "transmission", "ext_col", "int_col"],
        output_cols,
    )
    fitted = svd.fit_stored(
        train_rows(listings), Workspace(spark, out_dir), "singular_vectors"
    )
    return fitted.transform(listings).select("id", *output_cols)


def impute_engines(
    listings: DataFrame, imputer: ChainedImpute | TreeImpute, workspace: Workspace
) -> DataFrame:
    """Parse the listings and impute their engine columns, saving the fitted imputer and its validation errors."""
    cars = pin(parse_listings(spread(listings)).select("id", *imputer.lineage()["hp"]))
    fitted = imputer.fit_stored(cars, workspace, "imputer")
    workspace.write("validation_errors", fitted.state["errors"])
    hp_check_expr = f"if({imputer.validate['hp']} AND NOT hp_imputed, hp_estimate, null) AS hp_check"
    imputed_flags = [
        "hp_imputed",
        "displacement_imputed",
        "fuel_type_imputed AS fuel_imputed",
    ]
    return fitted.transform(cars).selectExpr(
        "id", "hp", "displacement", "fuel_type", *imputed_flags, hp_check_expr
    )


@job
def chained_model_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing horsepower, displacement and fuel type from each other and from model name and transmission.

    Every tenth listing is held out from the horsepower models. ``hp_check`` is the final estimate for holdout
    listings with known horsepower, and each round's saved validation error is measured on those same listings.
    """
    return impute_engines(
        read_listings(spark, data_dir), ENGINE_IMPUTER, Workspace(spark, out_dir)
    )


@job
def car_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate ``PRICE_MODEL`` on the parsed listings, and write feature importances and test predictions."""
    workspace = Workspace(spark, out_dir)
    price = F.when(F.col("src") == "train", parse_digits("price", ["$", ","]))
    parsed = parse_listings(spread(read_listings(spark, data_dir)))
    cars = pin(parsed.withColumn("price_value", price).drop("engine_text"))
    labelled = train_rows(cars, "price_value").withColumn(
        "fold", modulo_fold("id", PRICE_FOLDS)
    )
    scorer = per_fold_scorer(
        rmse=rmse("price_value", "prediction"), rmsle=rmsle("price_value", "prediction")
    )
    experiment = Experiment(
        PRICE_MODEL, range(PRICE_FOLDS), ["id", "price_value", "prediction"], scorer
    )
    result = experiment.run(workspace, labelled, filter_by_source(cars, "test"))
    workspace.write("importances", result.predictor.importances(spark))
    workspace.write_csv(
        "submission", result.test_predictions.select("id", "prediction")
    )
    return result.predictions.select("id", "fold", "price_value", "prediction")


@job
def top_brand_prices(
    spark: SparkSession, data_dir: str, *, brands: int = 10
) -> DataFrame:
    """Compute price quartiles and share of listings for the most frequent brands in the training set."""
    listings = read_listings(spark, data_dir).withColumn("price", parse_digits("price"))
    labelled = train_rows(listings, "brand", "price")
    price_stats = describe_groups(
        keep_most_frequent(labelled, ["brand"], brands), "price", ["brand"]
    )
    brand_stats = lookup(
        price_stats, value_counts(labelled, ["brand"]).drop("n"), ["brand"]
    )
    return brand_stats.select("brand", "n", "share", "q25", "median", "q75").orderBy(
        F.desc("n"), "brand"
    )
