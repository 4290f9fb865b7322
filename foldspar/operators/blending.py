"""Blending and ensembling of predictions from multiple models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import add_all, round_even, weighted_sum
from foldspar.functions.vectors import mean_vector
from foldspar.operators.materialize import collect_bounded, pin, create_small_dataframe
from foldspar.operators.metrics import roc_auc
from foldspar.operators.ranks import with_column_ranks
from foldspar.operators.reshape import melt

# Round means before comparing them so that floating-point summation order cannot break a tie.
BLEND_DECIMALS = 9


def pivot_predictions(
    predictions: DataFrame,
    keys: Sequence[str],
    model_col: str,
    models: Sequence[str],
    value: Column | str,
) -> DataFrame:
    """Pivot to one row per key and one column per model. Missing predictions are null and duplicates are dropped."""
    value = F.col(value) if isinstance(value, str) else value
    agg_exprs = [
        F.first(F.when(F.col(model_col) == name, value), ignorenulls=True).alias(name)
        for name in models
    ]
    return (
        predictions.filter(F.col(model_col).isin(*models))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def mean_prediction(columns: Sequence[str]) -> Column:
    """Return the rounded mean of the prediction columns."""
    return round_even(add_all(map(F.col, columns)) / len(columns), BLEND_DECIMALS)


def average_scores(
    predictions: DataFrame, keys: Sequence[str], scores_col: str, length: int
) -> DataFrame:
    """Return the rounded element-wise mean of each key's non-null score arrays, and their count as ``models``."""
    means = (
        predictions.filter(F.isnotnull(scores_col))
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("models"),
            mean_vector(scores_col, length).alias(scores_col),
        )
    )
    return means.withColumn(
        scores_col,
        F.transform(scores_col, lambda mean: round_even(mean, BLEND_DECIMALS)),
    )


def blend_ranks(
    df: DataFrame, weights: Mapping[str, float], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each column's average rank as ``<column>_rank``, and the weighted sum of those ranks.

    Ranking makes models with different score scales comparable. ``df`` is read twice.
    """
    ranked = with_column_ranks(df, {f"{name}_rank": name for name in weights}, by)
    return ranked.withColumn(
        output_col,
        weighted_sum({f"{name}_rank": weight for name, weight in weights.items()}),
    )


def score_cumulative_ensembles(
    predictions: DataFrame,
    key_col: str,
    model_col: str,
    models: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Rank classifiers by mean AUC across folds, and score the mean prediction of the top k for every k.

    ``predictions`` has one row per key and model, with ``fold``, ``prediction`` and the label. Only keys
    with a prediction from every model are used, so all ensemble sizes are scored on the same rows.
    """
    spark = predictions.sparkSession
    schema = f"{model_col} string, ensemble_size int, mean_fold_auc double"
    if not models:
        return create_small_dataframe(spark, [], f"{schema}, ensemble_auc double")
    agg_exprs = [
        F.max(F.when(F.col(model_col) == name, F.col(field))).alias(f"{field}{i}")
        for i, name in enumerate(models)
        for field in ("prediction", "fold")
    ]
    wide = pin(predictions.groupBy(key_col, label_col).agg(*agg_exprs).dropna())

    model_structs = {
        str(i): F.expr(f"struct(prediction{i} AS prediction, fold{i} AS fold)")
        for i in range(len(models))
    }
    melted = melt(wide, model_structs, [label_col], "_model").select(
        "_model", label_col, "value.*"
    )
    model_aucs = (
        roc_auc(melted, "prediction", label_col, ["_model", "fold"])
        .groupBy("_model")
        .agg(F.avg("auc"))
    )
    scores = {
        int(i): auc
        for i, auc in collect_bounded(model_aucs, "models")
        if auc is not None
    }
    order = sorted(
        range(len(models)),
        key=lambda i: (-round(scores.get(i, -math.inf), 12), models[i]),
    )

    means = {
        models[i]: mean_prediction([f"prediction{j}" for j in order[:size]])
        for size, i in enumerate(order, 1)
    }
    ensemble_aucs = roc_auc(
        melt(wide, means, [label_col], model_col), "value", label_col, [model_col]
    ).toDF(model_col, "ensemble_auc")
    ranking = create_small_dataframe(
        spark,
        [(models[i], size, scores.get(i)) for size, i in enumerate(order, 1)],
        schema,
    )
    return ranking.join(ensemble_aucs, model_col, "left")
