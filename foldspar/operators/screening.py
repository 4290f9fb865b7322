"""Univariate feature screening: fast metrics for how well a single column predicts a label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import bin_index
from foldspar.operators.joins import lookup
from foldspar.operators.reshape import melt


def purity(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Score each column by predicting the majority class for each of its distinct values, including null.

    ``mean_purity`` weights distinct values equally, while ``accuracy`` weights rows equally. ``gain`` is the
    improvement in accuracy over always predicting the overall majority class.
    """
    labelled_df = df.filter(F.isnotnull(label_col))
    long_df = melt(labelled_df, columns, [label_col], cast="string")
    counts = long_df.groupBy("column_name", "value", label_col).count()
    value_stats = counts.groupBy("column_name", "value").agg(
        F.expr("max(count) AS _right"), F.expr("sum(count) AS _n")
    )
    scores_df = value_stats.groupBy("column_name").agg(
        F.count("*").alias("n_groups"),
        F.expr("avg(_right / _n) AS mean_purity"),
        F.expr("sum(_right) AS _right"),
        F.expr("sum(_n) AS _n"),
    )
    baseline_df = (
        labelled_df.groupBy(label_col).count().agg(F.max("count").alias("_commonest"))
    )
    return lookup(scores_df, baseline_df, []).selectExpr(
        "column_name",
        "n_groups",
        "mean_purity",
        "_right / _n AS accuracy",
        "(_right - _commonest) / _n AS gain",
    )


def scan_thresholds(
    df: DataFrame, value_col: str, label_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Score each threshold on a numeric column by the AUC of predicting each side's positive rate for a 0/1 label.

    Values at or below the threshold are on the low side; nulls are on the high side. Rows are aggregated only
    once, into bins between adjacent thresholds.
    """
    thresholds = sorted(thresholds)
    bin_id = F.coalesce(bin_index(value_col, thresholds), F.lit(len(thresholds))).alias(
        "band"
    )
    bins = (
        df.filter(F.isnotnull(label_col))
        .groupBy(bin_id)
        .agg(F.count("*").alias("n"), F.sum(label_col).alias("hits"))
    )
    splits_df = bins.agg(F.collect_list(F.struct("*")).alias("_bands"))
    splits_df = splits_df.select(
        "_bands", F.posexplode(F.lit(thresholds)).alias("_cut", "threshold")
    )
    split_counts = splits_df.selectExpr(
        "threshold",
        *[
            f"aggregate(_bands, 0L, (sum, b) -> sum + if(b.band {op} _cut, b.{field}, 0)) AS {field}_{side}"
            for field in ("n", "hits")
            for side, op in (("low", "<="), ("high", ">"))
        ],
    )
    positive_share_low = "try_divide(hits_low, hits_low + hits_high)"
    negative_share_low = (
        "try_divide(n_low - hits_low, n_low + n_high - hits_low - hits_high)"
    )
    return split_counts.selectExpr(
        "threshold",
        "n_low",
        "n_high",
        "try_divide(hits_low, n_low) AS rate_low",
        "try_divide(hits_high, n_high) AS rate_high",
        f"(1 + abs({positive_share_low} - {negative_share_low})) / 2 AS auc",
    )
