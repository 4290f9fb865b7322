"""Survival analysis for censored outcomes: survival curves as regression targets, and pairwise ranking metrics.

``event`` is 1 if the event was observed and 0 if the row was censored. A pair is comparable if one
row had its event strictly before the other's time. A higher risk means an earlier event.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import all_known, constant
from foldspar.operators.dominance import sum_dominance_weights
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.operators.ordering import Ordering, running_sum
from foldspar.operators.ranks import distribution, exact_quantiles


def survival_curve(
    df: DataFrame, time: str, event: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``at_risk`` count, Kaplan-Meier ``survival`` and Nelson-Aalen ``hazard`` per distinct time.

    Censored rows count as at risk at their censoring time. Tied events are not smoothed.
    """
    time_counts = distribution(
        df.filter(F.isnotnull(event)),
        time,
        by,
        {"events": F.count_if(F.col(event) == 1)},
    )
    at_risk = F.expr("n_total - n_upto + n")
    rates = time_counts.select(
        *by, time, at_risk.alias("at_risk"), (F.col("events") / at_risk).alias("_rate")
    )
    running_sums = {
        "hazard": running_sum("_rate"),
        "_log": running_sum(F.expr("log1p(-_rate)")),
    }
    cumulative = Ordering([time], by).scan(rates, running_sums)
    # log1p(-rate) is undefined for a rate of 1. That rate empties the risk set, so it can only occur at the last time.
    return cumulative.select(
        *by,
        time,
        "at_risk",
        F.expr("if(_rate = 1, 0, exp(_log)) AS survival"),
        "hazard",
    )


def with_survival_targets(
    df: DataFrame, time: str, event: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``at_risk`` and the targets ``survival`` and ``neg_hazard`` at each row's time. Both decrease over time."""
    curve = (
        survival_curve(df, time, event, by)
        .withColumn("neg_hazard", 0 - F.col("hazard"))
        .drop("hazard")
    )
    return lookup(df, curve, [*by, time])


def event_horizons(
    df: DataFrame, time: str, event: str, percentiles: Sequence[int]
) -> dict[int, float]:
    """Return the given percentiles of the observed event times, or an empty dict if there are no events."""
    percentiles = sorted(percentiles)
    quantiles = exact_quantiles(
        df.filter(F.col(event) == 1),
        time,
        [percentile / 100 for percentile in percentiles],
    )
    return dict(zip(percentiles, quantiles, strict=False))


def event_before_horizon(time: str, event: str, horizon: Column | float) -> Column:
    """Return 1 if the event occurred before the horizon, 0 if not, and null if the row was censored before it."""
    return F.when(F.col(time) >= horizon, 0).when(
        F.isnotnull(time) & (F.col(event) == 1), 1
    )


def build_horizon_labels(
    df: DataFrame, time: str, event: str, horizons: Mapping[int, float]
) -> DataFrame:
    """Explode each row by horizon, adding ``pct``, ``horizon`` and ``label``, and drop rows with a null label."""
    entries = [
        {"pct": percentile, "horizon": horizon}
        for percentile, horizon in horizons.items()
    ]
    exploded = df.select(
        "*", F.inline(constant(entries, "array<struct<pct: int, horizon: double>>"))
    )
    return exploded.withColumn(
        "label", event_before_horizon(time, event, F.col("horizon"))
    ).filter("label IS NOT NULL")


def _aggregate_later_rows(
    df: DataFrame,
    time: str,
    event: str,
    risk: str,
    by: Sequence[str],
    limits: Mapping[str, tuple[Column, bool]],
) -> DataFrame:
    """Aggregate later rows with a risk below each ``limit``, per distinct time ``x`` and ``risk`` with ``events``.

    ``limits`` maps a name to an expression of ``risk`` and an inclusive flag; an unbounded ``all`` is always added.
    ``n`` counts the matching rows and ``risk_sum`` sums their risks. A zero-event placeholder row retains every group.
    """
    valid = df.filter(all_known(time, event, risk))
    coords = [
        F.col(time).cast("double").alias("x"),
        F.col(risk).cast("double").alias("risk"),
    ]
    stats = pin(
        valid.groupBy(*by, *coords).agg(
            F.count("*").alias("n"), F.count_if(F.col(event) == 1).alias("events")
        )
    )
    points = stats.withColumns({"y": F.col("risk"), "risk_sum": F.expr("n * risk")})
    limit_structs = [
        F.struct(
            F.lit(name).alias("limit"),
            limit.alias("y"),
            F.lit(inclusive).alias("inclusive"),
        )
        for name, (limit, inclusive) in {
            **limits,
            "all": (F.lit(math.inf), True),
        }.items()
    ]
    queries = stats.filter("events > 0").select(
        *by, "x", "risk", "events", F.inline(F.array(*limit_structs))
    )
    dominance_sums = sum_dominance_weights(points, queries, ["n", "risk_sum"], by)
    placeholders = stats.groupBy(*by).agg(
        F.lit(0).alias("events"), F.lit(0.0).alias("n")
    )
    return dominance_sums.unionByName(placeholders, allowMissingColumns=True)


def concordance(
    df: DataFrame, time: str, event: str, risk: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Harrell's C-index per group: the fraction of comparable ``pairs`` ranked correctly by risk.

    ``concordant`` pairs have the higher risk on the earlier event, and ``tied`` pairs count as 0.5.
    """
    limits = {"below": (F.col("risk"), False), "upto": (F.col("risk"), True)}
    counts = (
        _aggregate_later_rows(df, time, event, risk, by, limits)
        .groupBy(*by)
        .agg(
            *[
                F.expr(f"sum(if(`limit` = '{name}', events * bigint(n), 0)) AS _{name}")
                for name in ("all", "below", "upto")
            ]
        )
    )
    pair_counts = counts.selectExpr(
        *by, "_all AS pairs", "_below AS concordant", "_upto - _below AS tied"
    )
    return pair_counts.withColumn(
        "c_index", F.expr("try_divide(concordant + tied / 2, pairs)")
    )


def equity_score(c_index: str = "c_index") -> Column:
    """Return the mean C-index across groups minus its standard deviation, which penalises uneven performance."""
    return F.avg(c_index) - F.stddev_pop(c_index)


def margin_ranking_loss(
    df: DataFrame,
    time: str,
    event: str,
    risk: str,
    by: Sequence[str] = (),
    margin: float = 1.0,
) -> DataFrame:
    """Compute each event's mean hinge loss against all later rows, averaged over the ``events`` in each group.

    The loss for a pair is ``max(0, margin - (event_risk - later_risk))``.
    An event with no later rows has zero loss.
    """
    later_sums = _aggregate_later_rows(
        df, time, event, risk, by, {"safe": (F.col("risk") - margin, True)}
    )
    # The loss is linear in the later risk, so sum over all later rows and subtract those that meet the margin ("safe").
    sign = "if(`limit` = 'all', 1, -1)"
    losses = later_sums.groupBy(*by, "x", "risk", "events").agg(
        F.expr("max(n) AS _later"),
        F.expr(f"sum({sign} * (risk_sum + n * ({margin!r}D - risk))) AS _loss"),
    )
    return losses.groupBy(*by).agg(
        F.expr("sum(events) AS events"),
        F.expr("sum(events * bigint(_later)) AS pairs"),
        F.expr(
            "try_divide(sum(events * coalesce(try_divide(_loss, _later), 0)), sum(events)) AS loss"
        ),
    )
