"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

If a source's target is 2.4 times its size, every document is included twice, and those whose hash is at or below
a threshold are included a third time. The threshold comes from a histogram of token counts by hash prefix: only
the bucket containing the target is refined, using further bits, until it holds a single hash. A larger budget
only raises thresholds, so each mix is a superset of all smaller ones.

Per-source data stays in DataFrames throughout, so there is no limit on the number of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.llm.text import column, text_or_empty, word_count
from foldspar.operators.joins import lookup, unique_column_name
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.ordering import Ordering

_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def _draw(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(key).cast("string")), 64 - _HASH_BITS
    )


def repeating_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted in code point order, nulls last."""
    sources = docs.select(column(source).cast("string").alias("source")).distinct()
    ranked = Ordering(["unnamed", "source"]).number(
        sources.withColumn("unnamed", F.isnull("source")), "rank"
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("rank") - 1) % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document for one or more budgets.

    ``thresholds`` has one row per source and budget: ``source_size`` and ``target`` in tokens, the number of
    full ``epochs``, and the hash ``threshold`` at or below which a document gets one extra copy.
    """

    thresholds: DataFrame
    budgets: tuple[float, ...]
    key: str
    source: str
    seed: int

    def count_copies(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Add each row's number of ``copies`` for a planned budget, and its source's ``source_size`` and ``target``.

        Defaults to the largest budget. Sources missing from the plan get 0 in all three columns.
        """
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        join_key = unique_column_name(docs, "_source")
        plan_col = unique_column_name(docs, "_plan")
        plan_struct = F.struct("source_size", "target", "epochs", "threshold").alias(
            plan_col
        )
        source_plans = self.thresholds.filter(F.col("budget") == budget).select(
            F.col("source").alias(join_key), plan_struct
        )
        joined = lookup(
            docs.withColumn(join_key, column(self.source).cast("string")),
            source_plans,
            [join_key],
        )
        extra_copy = (_draw(self.key, self.seed) <= F.col(plan_col)["threshold"]).cast(
            "int"
        )
        output_cols = {
            field: F.col(plan_col)[field] for field in ("source_size", "target")
        }
        output_cols["copies"] = F.col(plan_col)["epochs"] + extra_copy
        return joined.withColumns(
            {field: F.zeroifnull(value) for field, value in output_cols.items()}
        ).drop(join_key, plan_col)

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the sampled dataset, with the planned number of copies of each row and its columns unchanged."""
        row_col = unique_column_name(docs, "_row")
        wrapped = docs.select(
            *map(column, {self.key, self.source}), F.struct("*").alias(row_col)
        )
        return self.count_copies(wrapped, budget).select(
            F.inline(F.array_repeat(row_col, F.col("copies").cast("int")))
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3.0,
    *,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> Mix:
    """Plan mixes for ``budgets`` (multiples of the total token count), allocated by ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others
    by weight. Each source comes within half a document of its target. ``size`` is a row's token count and
    defaults to the word count of ``text``.

    Null is treated as a regular source, and sources without a positive weight are excluded. A null or negative
    size counts as 0. Sampling depends only on ``key`` and ``seed``, so it is deterministic, and rows from the same
    source with equal or null keys are sampled together as one document.
    """
    spark, budgets = docs.sparkSession, tuple(
        sorted({float(budget) for budget in budgets})
    )
    if not budgets or budgets[0] < 0 or max_epochs <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive number of epochs"
        )
    if not isinstance(weights, DataFrame):
        weights = create_small_dataframe(
            spark, list(weights.items()), "source string, weight double"
        )
    size = F.greatest(
        (word_count(text_or_empty("text")) if size is None else size).cast("bigint"),
        F.lit(0),
    )
    source_name = column(source).cast("string").alias("source")
    hashed_docs = pin(
        docs.select(source_name, _draw(key, seed).alias("draw"), size.alias("size"))
    )

    source_sizes = hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = lookup(
        source_sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    sources = pin(weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    targets = reduce(
        DataFrame.union,
        [_allocate_token_targets(sources, budget, max_epochs) for budget in budgets],
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = targets.withColumns(
        {"epochs": epochs, "missing": F.col("target") - epochs * F.col("source_size")}
    )

    thresholds = lookup(
        targets, _search_thresholds(hashed_docs, targets), ["source", "budget"]
    ).fillna(-1, "threshold")
    return Mix(pin(thresholds.drop("missing")), budgets, key, source, seed)


def _allocate_token_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until uncapped sources cover the capped ones' shortfall."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap, rate = size * max_epochs, 0.0
    while True:
        is_capped = weight * rate >= cap
        sums = [
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            *map(F.zeroifnull, sums)
        ).first()
        next_rate = (
            (budget * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            target = F.least(cap, weight * rate).alias("target")
            return sources.select(
                "source", F.lit(budget).alias("budget"), "source_size", target
            )
        rate = next_rate


def _search_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled token count is closest to ``missing``."""
    prefixes = targets.filter("missing > 0").select(
        "source", "budget", F.lit(0).cast("bigint").alias("prefix"), "missing"
    )
    thresholds = []
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundaries = pin(
            _boundary_buckets(hashed_docs.filter("size > 0"), prefixes, shift)
        )
        threshold = F.when(
            2 * F.col("missing") >= F.col("tokens"), F.col("low")
        ).otherwise(F.col("low") - 1)
        thresholds.append(
            boundaries.filter("low = high").select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        prefixes = boundaries.filter("low < high").selectExpr(
            "source", "budget", "bucket AS prefix", "missing"
        )
        if prefixes.isEmpty():
            break
    return reduce(DataFrame.union, thresholds)


def _boundary_buckets(
    hashed_docs: DataFrame, prefixes: DataFrame, shift: int
) -> DataFrame:
    """Split each prefix by the next hash bits and return the bucket where cumulative tokens reach ``missing``."""
    bucket = F.shiftright("draw", shift)
    bucketed = hashed_docs.withColumns(
        {"bucket": bucket, "prefix": F.shiftright(bucket, _BITS_PER_LEVEL)}
    )
    candidates = lookup(bucketed, prefixes, ["source", "prefix"], "inner")
    histogram = candidates.groupBy("source", "budget", "missing", "bucket").agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    # Each window partition holds one histogram of at most 2 ** _BITS_PER_LEVEL rows.
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - F.col("tokens")
    return histogram.withColumn("missing", F.col("missing") - preceding_tokens).filter(
        "0 < missing AND missing <= tokens"
    )
