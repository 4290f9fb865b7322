"""Feature cleaning, imputation, binning and validation splits for the episodes dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import rescale, round_even
from foldspar.functions.statistics import rmse
from foldspar.operators import splits
from foldspar.operators.binning import KMeansBins
from foldspar.operators.categories import NearestFrequent
from foldspar.operators.imputers import ConditionalImpute, ConfidentModeImpute, Impute
from foldspar.operators.projections import Derive, MissingFlags
from foldspar.operators.reshape import melt
from foldspar.operators.stages import Chain, Parallel
from foldspar.plans import job
from foldspar.plans.episodes import REPAIR_EXPRESSIONS, read_episodes
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

NUMERIC_REPAIR = Chain(
    [
        Derive(REPAIR_EXPRESSIONS),
        MissingFlags(
            {"length_missing": "length_minutes", "guest_missing": "guest_popularity"}
        ),
        Impute(["length", "guest", "length_minutes"]),
    ]
)


@job
def episode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip and scale numeric features to [0, 1] for all sources, flagging nulls and imputing training means."""
    episodes = read_episodes(spark, data_dir)
    fitted = NUMERIC_REPAIR.fit_stored(
        train_rows(episodes), Workspace(spark, out_dir), "numeric_repair"
    )
    return fitted.transform(episodes).select(
        "id",
        "src",
        rescale("length", 5, 120).alias("length_scaled"),
        F.sqrt(rescale("length_minutes", 5, 120)).alias("length_root"),
        F.expr("host / 100 AS host_scaled"),
        F.expr("guest / 100 AS guest_scaled"),
        F.expr("ads / 3 AS ads_scaled"),
        "length_missing",
        "guest_missing",
    )


@job
def nearest_frequent_value(
    spark: SparkSession, data_dir: str, *, min_count: int = 5
) -> DataFrame:
    """Discretise episode length by rounding, mapping values rare in training to the nearest frequent value."""
    df = read_episodes(spark, data_dir).select(
        "id", "src", round_even("length_minutes").alias("whole_minutes")
    )
    mapped_df = (
        NearestFrequent({"nearest": "whole_minutes"}, min_count)
        .fit(train_rows(df))
        .transform(df)
    )
    return mapped_df.selectExpr(
        "id", "whole_minutes", "nearest", "nearest != whole_minutes AS moved"
    )


@job
def confident_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lengths with a well-supported mode by host popularity, falling back to guest popularity."""
    episodes = filter_by_source(read_episodes(spark, data_dir), "train", "test")
    groups = {"host": ("host_popularity", 100), "guest": ("guest_popularity", 50)}
    imputer = ConfidentModeImpute("length_minutes", groups, min_share=0.3).fit(episodes)
    return imputer.transform(episodes.filter("length_minutes IS NULL")).selectExpr(
        "id",
        "length_minutes AS filled",
        "coalesce(evidence.basis, 'none') AS basis",
        "evidence.donors",
        "evidence.mode_share",
    )


@job
def kmeans_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 300
) -> DataFrame:
    """Discretise episode length into ``k`` k-means bins fitted on the training set, and save the bin edges."""
    episodes = read_episodes(spark, data_dir)
    binner = KMeansBins("length_minutes", k)
    fitted = binner.fit_stored(
        train_rows(episodes), Workspace(spark, out_dir), "length_bins"
    )
    return fitted.transform(episodes.select("id", "length_minutes"))


@job
def validation_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = splits.DEFAULT_SEED,
    folds: int = 5,
    holdout_fraction: float = 0.2,
    repeats: int = 25,
) -> DataFrame:
    """Assign each training row a random fold, a genre-stratified fold and repeated holdout flags."""
    train_df = train_rows(read_episodes(spark, data_dir)).select("id", "genre")
    return splits.with_stratified_folds(
        train_df, ["id"], ["genre"], folds, seed, "stratified_fold"
    ).select(
        "id",
        "genre",
        splits.random_fold(["id"], folds, seed).alias("fold"),
        "stratified_fold",
        splits.holdout_flags(["id"], repeats, holdout_fraction, seed).alias("held_out"),
    )


@job
def imputer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a fifth of the known lengths and report each imputer's fill count and RMSE."""
    train_df = train_rows(read_episodes(spark, data_dir), "length_minutes")
    imputers = {
        "mean": Impute(["mean"], "mean"),
        "median": Impute(["median"], "median"),
        "podcast_mean": ConditionalImpute({"podcast_mean": ["podcast_name"]}, "mean"),
        "host_mode": ConfidentModeImpute(
            "host_mode", {"host": ("host_popularity", 100)}, min_share=0.3
        ),
    }
    is_masked = splits.modulo_fold("id", 5) == 0
    fitted = Parallel(list(imputers.values())).fit(
        train_df.filter(~is_masked).withColumns(
            dict.fromkeys(imputers, F.col("length_minutes"))
        )
    )
    df = fitted.transform(
        train_df.filter(is_masked).withColumns(
            dict.fromkeys(imputers, F.lit(None).cast("double"))
        )
    )
    return (
        melt(df, list(imputers), ["length_minutes"], "imputer")
        .groupBy("imputer")
        .agg(
            F.count("*").alias("hidden"),
            F.count("value").alias("filled"),
            rmse("length_minutes", "value").alias("rmse"),
        )
    )


@job
def exploration_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1
) -> DataFrame:
    """Flag an exact genre-stratified sample of training rows, for analyses too slow to run on the full dataset."""
    train_df = train_rows(read_episodes(spark, data_dir)).select("id", "genre")
    return splits.with_exact_sample(train_df, ["id"], fraction, strata=["genre"])
