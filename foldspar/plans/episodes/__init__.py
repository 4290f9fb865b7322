"""Jobs for the podcast episodes dataset, where the target is listening time in minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.operators.splits import modulo_fold
from foldspar.sources.tables import read_table

TARGET = "listening_minutes"
INPUTS = [
    "podcast_name",
    "episode_title",
    "length_minutes",
    "genre",
    "host_popularity",
    "publication_day",
    "publication_time",
    "guest_popularity",
    "number_of_ads",
    "sentiment",
]
NUMERIC = ["length_minutes", "host_popularity", "guest_popularity", "number_of_ads"]
CATEGORIES = [name for name in INPUTS if name not in NUMERIC]
FOLDS = 5

# Smoothing strength: the row count at which a key's mean target and the overall mean have equal weight.
SMOOTHING = 35.0

# Restrict the numeric features to plausible ranges. Nulls are preserved for length and popularity.
REPAIR_EXPRESSIONS = {
    "length": "CASE WHEN length_minutes < 5 THEN 5 WHEN length_minutes > 120 THEN 120 ELSE length_minutes END",
    "host": "CASE WHEN host_popularity < 0 THEN 0 WHEN host_popularity > 100 THEN 100 ELSE host_popularity END",
    "guest": "CASE WHEN guest_popularity < 0 THEN 0 WHEN guest_popularity > 100 THEN 100 ELSE guest_popularity END",
    "ads": "if(number_of_ads <= 4, number_of_ads, 0)",
}


def read_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episodes")


def split_train_test(episodes: DataFrame) -> DataFrame:
    """Return labelled training rows with ``fold`` set to the id modulo 5, and test rows with a null fold."""
    is_train = F.col("src") == "train"
    filtered = episodes.filter(
        (is_train & F.isnotnull(TARGET)) | (F.col("src") == "test")
    )
    return filtered.withColumn("fold", F.when(is_train, modulo_fold("id", FOLDS)))
