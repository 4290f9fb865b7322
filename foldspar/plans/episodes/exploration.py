"""Exploratory data analysis and profiling jobs for the episodes table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldspar.functions.statistics import rmse
from foldspar.operators import profile
from foldspar.operators.aggregates import describe_groups
from foldspar.operators.association import correlations
from foldspar.operators.binning import QuantileBins
from foldspar.operators.encoding_search import key_sets
from foldspar.operators.joins import with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.moments import group_least_squares
from foldspar.operators.ordered_categories import OrderCategories, profile_ordered
from foldspar.operators.ordering import Ordering, group_sum, running_sum
from foldspar.operators.ranks import approximate_quantiles
from foldspar.operators.series import with_neighbor_mean
from foldspar.operators.stability import stability_index
from foldspar.plans import job
from foldspar.plans.episodes import CATEGORIES, INPUTS, NUMERIC, TARGET, read_episodes
from foldspar.sources.tables import train_rows
from foldspar.sources.workspace import Workspace

# The levels of each ordinal column, in ascending order.
CATEGORY_ORDERS = {
    "publication_day": [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ],
    "publication_time": ["Dawn", "Midday", "Dusk", "Late"],
    "sentiment": ["Gloomy", "Even", "Upbeat"],
}


@job
def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column per source, including exact quartiles and a normality test."""
    return profile.summarise_columns(
        read_episodes(spark, data_dir), [*NUMERIC, TARGET], by=["src"]
    )


@job
def unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical values between train and test to find categories that an encoder would not have seen."""
    return profile.compare_domains(read_episodes(spark, data_dir), CATEGORIES)


@job
def group_target_spread(
    spark: SparkSession, data_dir: str, *, min_rows: int = 5
) -> DataFrame:
    """Summarise the target per podcast and title with enough rows. Low variance indicates a good encoding key."""
    keys = ["podcast_name", "episode_title"]
    group_stats = describe_groups(
        train_rows(read_episodes(spark, data_dir), *keys, TARGET), TARGET, keys
    )
    summary = group_stats.filter(F.col("n") >= min_rows).select(
        *keys, "n", "mean", "std", "median", "min_value", "max_value"
    )
    ranked = Ordering(["_fewest", "episode_title"], ["podcast_name"]).scan(
        summary.withColumn("_fewest", -F.col("n")),
        {
            "_rank": running_sum(F.lit(1)),
            "_groups": group_sum(F.lit(1)),
            "_std": group_sum("std"),
        },
    )
    return ranked.selectExpr(
        *summary.columns,
        "try_divide(std, mean) AS cv",
        "_std / _groups AS podcast_mean_std",
        "int(_rank) AS size_rank",
    )


@job
def binned_target_surface(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute the mean target on a quantile grid of length and host popularity, both raw and centred per podcast."""
    axes = {"length": "length_minutes", "host": "host_popularity"}
    train_df = train_rows(read_episodes(spark, data_dir), *axes.values(), TARGET)
    binned = (
        QuantileBins(axes, bins)
        .fit(train_df)
        .transform(
            with_group_stats(train_df, ["podcast_name"], {"_usual": F.avg(TARGET)})
        )
    )
    bin_cols = [
        F.col(axis)[field].alias(f"{axis}_{suffix}")
        for field, suffix in (("number", "bin"), ("midpoint", "mid"))
        for axis in axes
    ]
    bin_stats = binned.groupBy(*bin_cols).agg(
        F.count("*").alias("n"),
        F.avg(TARGET).alias("mean_target"),
        F.avg(F.col(TARGET) - F.col("_usual")).alias("mean_adjusted"),
    )
    window = Window.partitionBy("length_bin")
    return bin_stats.withColumn(
        "length_bin_mean",
        F.expr("sum(n * mean_target)").over(window) / F.sum("n").over(window),
    )


@job
def rolling_neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's target as the mean of its 299 nearest neighbours in length order, a length-only baseline."""
    df = train_rows(read_episodes(spark, data_dir), TARGET)
    df = df.select(
        F.isnull("length_minutes").alias("_unknown"), "length_minutes", "id", TARGET
    )
    predictions = with_neighbor_mean(
        df,
        Ordering(["_unknown", "length_minutes", "id"]),
        TARGET,
        before=150,
        after=149,
    )
    predictions = pin(predictions.select("id", "neighbors", "neighbor_mean", TARGET))
    return with_group_stats(
        predictions, [], {"rmse": rmse(TARGET, "neighbor_mean")}
    ).drop(TARGET)


@job
def group_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress listening time on length and host popularity per podcast, to compare their coefficients."""
    train_df = train_rows(read_episodes(spark, data_dir), "podcast_name")
    fits = group_least_squares(
        train_df,
        ["length_minutes", "host_popularity"],
        TARGET,
        ["podcast_name"],
        min_rows=5,
    )
    return fits.selectExpr(
        "podcast_name",
        "n",
        "intercept",
        "weights[0] AS length_coef",
        "weights[1] AS host_coef",
        "r2",
    )


@job
def approx_key_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the cardinality of every feature and feature pair, per source and overall, to size encodings."""
    sketches = profile.key_sketches(
        read_episodes(spark, data_dir), key_sets(INPUTS, [1, 2]), ["src"]
    )
    stored = Workspace(spark, out_dir).write("key_sketches", sketches)
    return profile.estimate_distinct_keys(
        stored.withColumn("src", F.explode(F.array("src", F.lit("all")))), ["src"]
    )


@job
def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the continuous training columns in one pass, within a rank error of 0.001."""
    cols = ["length_minutes", "host_popularity", "guest_popularity", TARGET]
    edges = approximate_quantiles(
        train_rows(read_episodes(spark, data_dir)),
        cols,
        [p / 100 for p in range(1, 100)],
    )
    return edges.select("*", F.posexplode("quantiles")).selectExpr(
        "column_name", "pos + 1 AS pct", "n", "col AS edge"
    )


@job
def episode_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, cardinality and range, and report the narrowest data type that fits it."""
    return profile.type_profile(read_episodes(spark, data_dir)).drop("description")


@job
def correlations_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate length, host popularity and listening time within each genre, to see whether genres differ."""
    cols = ["length_minutes", "host_popularity", TARGET]
    return correlations(
        train_rows(read_episodes(spark, data_dir), "genre"), cols, by=["genre"]
    ).filter("n > 0")


@job
def ordered_category_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    orders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write the episodes with ordered categories, and profile each podcast in ordinal rather than alphabetical order.

    The profile reads both the data and the category orders back from the Parquet files, as a downstream job would.
    """
    workspace = Workspace(spark, out_dir)
    episodes = read_episodes(spark, data_dir)
    workspace.write(
        "episodes",
        OrderCategories(orders or CATEGORY_ORDERS).fit(episodes).transform(episodes),
    )
    reloaded = spark.read.parquet(workspace.require("episodes").folder.path)
    return profile_ordered(
        reloaded.filter("podcast_name IS NOT NULL"), ["podcast_name"]
    )


@job
def population_stability(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for the test and org sources against train.

    A PSI above 0.25 is commonly considered significant drift.
    """
    psi = stability_index(
        read_episodes(spark, data_dir),
        NUMERIC,
        CATEGORIES,
        "src",
        "train",
        ["test", "org"],
        bins,
    )
    return psi.withColumnRenamed("src", "other_src")
