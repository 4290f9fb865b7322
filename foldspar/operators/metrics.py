"""Exact evaluation metrics for any number of models, runs or folds (``by``) in a single query plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName, all_known, clip, column
from foldspar.functions.vectors import reciprocal_rank, top_labels
from foldspar.operators.joins import lookup, with_group_stats
from foldspar.operators.materialize import pin
from foldspar.operators.ordering import Ordering
from foldspar.operators.ranks import distribution, within_quantiles
from foldspar.operators.reshape import melt

# Probabilities are clipped to this minimum so that a confidently wrong prediction has a finite log loss.
MIN_PROBABILITY = 1e-15

# Evaluated over a score distribution with positive counts in "pos": each positive outranks the negatives below it.
_AUC_SQL = """try_divide(
    sum(pos * (n_upto - pos_upto - (n - pos) / 2)), double(sum(pos)) * sum(n - pos)) AS auc"""

_MCC_SQL = """coalesce(try_divide(
    double(tp) * tn - double(fp) * fn, sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))), 0) AS mcc"""


def _negative_log_likelihood(probability: Column) -> Column:
    return -F.log(clip(probability, MIN_PROBABILITY, 1.0))


def cross_entropy(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Return the per-row log loss, given the predicted probability that the 0/1 label is 1."""
    label = column(label)
    probability = column(probability)
    return _negative_log_likelihood(
        F.when(label == 1, probability).when(label == 0, 1 - probability)
    )


def _score_distribution(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    return distribution(
        df.filter(F.isnotnull(label)), score, by, {"pos": F.count_if(F.col(label) == 1)}
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half.

    The result is null unless both classes are present.
    """
    return _score_distribution(df, score, label, by).groupBy(*by).agg(F.expr(_AUC_SQL))


def binary_report(
    df: DataFrame,
    probability: str,
    label: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute confusion counts, accuracy, Matthews correlation, log loss and AUC.

    Probabilities above ``threshold`` are predicted positive.
    """
    p = F.col(probability)
    positives = F.col("pos")
    negatives = F.expr("n - pos")
    prediction = (p > threshold).cast("int")
    counts = (
        _score_distribution(df, probability, label, by)
        .groupBy(*by)
        .agg(
            F.sum(positives * prediction).alias("tp"),
            F.sum(negatives * prediction).alias("fp"),
            F.sum(positives * (1 - prediction)).alias("fn"),
            F.sum(negatives * (1 - prediction)).alias("tn"),
            F.try_divide(
                F.sum(
                    positives * _negative_log_likelihood(p)
                    + negatives * _negative_log_likelihood(1 - p)
                ),
                F.sum("n"),
            ).alias("log_loss"),
            F.expr(_AUC_SQL),
        )
    )
    metrics = [F.expr("(tp + tn) / (tp + fp + fn + tn) AS accuracy"), F.expr(_MCC_SQL)]
    return counts.select(*by, "tp", "fp", "fn", "tn", *metrics, "log_loss", "auc")


def threshold_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC and precision-recall curves, predicting positive for scores at or above each ``threshold``.

    Returns one row per distinct score, with the confusion counts, ``recall``, ``false_alarms`` (false positive rate),
    ``precision``, ``mcc`` and the group's ``average_precision``. ``is_best`` marks the highest threshold that
    maximizes ``mcc``.
    """
    predicted_positives = {
        "tp": F.expr("pos_total - pos_upto + pos"),
        "n_called": F.expr("n_total - n_upto + n"),
    }
    counts = [
        "tp",
        "n_called - tp AS fp",
        "pos_total - tp AS fn",
        "n_total - n_called - pos_total + tp AS tn",
    ]
    rates = [
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_alarms",
    ]
    score_counts = _score_distribution(df, score, label, by).withColumns(
        predicted_positives
    )
    points = score_counts.select(
        *by, F.col(score).alias("threshold"), *map(F.expr, counts), "pos"
    )
    curve = pin(points.selectExpr("*", *rates, "tp / (tp + fp) AS precision", _MCC_SQL))
    group_stats = {
        "average_precision": F.expr("try_divide(sum(pos * precision), sum(pos))"),
        "_best": F.expr("max_by(threshold, struct(round(mcc, 12), threshold))"),
    }
    return (
        with_group_stats(curve, by, group_stats)
        .withColumn("is_best", F.expr("threshold = _best"))
        .drop("pos", "_best")
    )


def confusion_report(
    df: DataFrame,
    scores: str,
    label: str,
    classes: Sequence[str],
    by: Sequence[str],
    k: int = 3,
) -> DataFrame:
    """Return the non-zero cells of a confusion matrix, each with its ``share`` of the predicted class.

    Every cell also includes its group's ``accuracy`` and mean average precision ``map<k>``.
    """
    ranked = df.filter(all_known(scores, label)).select(
        *by, F.col(label).alias("actual"), top_labels(scores, classes, k).alias("_top")
    )
    cells = ranked.groupBy(*by, F.col("_top")[0].alias("predicted"), "actual").agg(
        F.count("*").alias("n"),
        F.sum(reciprocal_rank("_top", "actual")).alias("_points"),
    )
    # These windows hold at most one row per pair of classes.
    group_window = Window.partitionBy(*by)
    total = F.sum("n")
    return cells.select(
        *by,
        "predicted",
        "actual",
        "n",
        (F.col("n") / total.over(Window.partitionBy(*by, "predicted"))).alias("share"),
        (
            F.expr("sum(if(predicted = actual, n, 0))").over(group_window)
            / total.over(group_window)
        ).alias("accuracy"),
        (F.sum("_points").over(group_window) / total.over(group_window)).alias(
            f"map{k}"
        ),
    )


def trimmed_rmse(
    df: DataFrame, residual: str, by: Sequence[str] = (), tail: float = 0.01
) -> DataFrame:
    """Compute the RMSE of the residuals between their ``tail`` and ``1 - tail`` quantiles, inclusive."""
    weight = F.when(within_quantiles(tail, 1 - tail), F.col("n"))
    rmse = F.sqrt(F.sum(weight * F.col(residual) * F.col(residual)) / F.sum(weight))
    return distribution(df, residual, by).groupBy(*by).agg(rmse.alias("trimmed_rmse"))


def residuals_by(
    df: DataFrame, residual: str, groupings: Mapping[str, Column]
) -> DataFrame:
    """Compute bias and MSE for each non-null value of each grouping, ranked by descending MSE within the grouping."""
    melted = melt(df, groupings, [residual], "grouped_by", "group_value", cast="string")
    group_stats = (
        melted.filter(all_known("group_value", residual))
        .groupBy("grouped_by", "group_value")
        .agg(
            F.count("*").alias("n"),
            F.avg(residual).alias("mean_residual"),
            F.avg(F.col(residual) * F.col(residual)).alias("mean_squared"),
        )
    )
    descending_mse = Ordering(["_fit", "group_value"], ["grouped_by"])
    ranked = descending_mse.number(
        group_stats.withColumn("_fit", -F.col("mean_squared")), "error_rank"
    )
    return ranked.withColumn("error_rank", F.col("error_rank").cast("int")).drop("_fit")


def uncertainty_profile(
    df: DataFrame,
    probability: str,
    label: str,
    category: str,
    band: tuple[float, float] = (0.4, 0.6),
) -> DataFrame:
    """For each category, count the rows with a probability inside ``band`` and report in-band and overall label rates.

    ``band_auc`` measures how well the probability still separates the classes inside the band.
    """
    in_band = F.col(probability).between(*band)
    profile = df.groupBy(category).agg(
        F.count("*").alias("n_all"),
        F.count_if(in_band).alias("n_band"),
        F.avg(in_band.cast("int")).alias("band_share"),
        F.avg(label).alias("rate_all"),
        F.avg(F.when(in_band, F.col(label))).alias("rate_band"),
    )
    return lookup(
        profile, roc_auc(df.filter(in_band), probability, label).toDF("band_auc"), []
    )
