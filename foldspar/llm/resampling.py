"""Importance resampling of a raw corpus to select documents that resemble a target corpus (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams, so the model is a single array of log ratios. A document's
weight is the mean log ratio of its features. Adding Gumbel noise and taking the top-k scores samples without
replacement, with probability proportional to exp(weight). Weights and scores are integers in thousandths of a nat,
so they do not depend on how the rows are partitioned.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.quickselect import rank_top_k
from foldspar.llm.rows import row_identity, sparse_lookup
from foldspar.llm.terms import Terms, chunk_slices, segment_sums, split_terms
from foldspar.llm.text import text_or_empty
from foldspar.operators.joins import unique_column_name
from foldspar.operators.materialize import pin
from foldspar.operators.matrices import sum_batches
from foldspar.session import map_concurrently
from foldspar.sources.saved import Saveable

UNITS_PER_NAT = 1000

# The model holds one value per bucket and is sent to every task. This caps its size at 32 MB.
MAX_BUCKETS = 1 << 22

_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams(Saveable):
    """Feature hasher for n-grams of ``shortest`` to ``longest`` words, joined by spaces and bucketed by CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"expected 1 <= shortest <= longest, and 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, words: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket indices in document order and the feature count per document."""
        space = pa.scalar(b" ", words.values.type)
        for length in range(self.shortest, self.longest + 1):
            ngrams, counts = words.values, np.maximum(words.counts - length + 1, 0)
            if length > 1:
                doc_indices = words.owners
                starts = np.flatnonzero(
                    doc_indices[: 1 - length] == doc_indices[length - 1 :]
                )
                ngrams = pc.binary_join_element_wise(
                    *[ngrams.take(starts + offset) for offset in range(length)], space
                )
            encoded = ngrams.dictionary_encode()
            hashes = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            yield (hashes % self.buckets)[encoded.indices.to_numpy()], counts

    def count(self, docs: DataFrame, text: str = "text") -> np.ndarray:
        """Count the features in each hash bucket across all documents."""

        def count_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            bucket_ids = (
                ids
                for chunk in chunk_slices(batch[0])
                for ids, _ in self.of(split_terms(batch[0][chunk]))
            )
            return {
                "counts": sum(
                    np.bincount(ids, minlength=self.buckets) for ids in bucket_ids
                )
            }

        sums = sum_batches(docs.select(text_or_empty(text).alias("text")), count_batch)
        return sums.get("counts", np.zeros(self.buckets, np.int64))


@dataclass(frozen=True)
class ImportanceModel(Saveable):
    """Per-bucket log ratios of relative feature frequency, target corpus over raw corpus, rounded down."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
        text: str = "text",
    ) -> "ImportanceModel":
        """Fit on all rows of both corpora, including duplicates. Add-one smoothing allows either to be empty."""
        raw_counts, target_counts = map_concurrently(
            raw.sparkSession, lambda docs: features.count(docs, text) + 1, [raw, target]
        )
        ratios = (
            target_counts
            * float(raw_counts.sum())
            / (raw_counts * float(target_counts.sum()))
        )
        return cls(
            features,
            np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (the mean log ratio, rounded down, or 0 if no features)."""

        def compute_metrics(words: Terms) -> np.ndarray:
            partial_sums = [
                (counts, segment_sums(self.gains[ids], counts))
                for ids, counts in self.features.of(words)
            ]
            n_features, total = np.sum(partial_sums, axis=0)
            return np.array(
                [words.counts, n_features, total // np.maximum(n_features, 1)]
            )

        @F.arrow_udf(", ".join(f"{name} bigint" for name in _METRIC_COLUMNS))
        def metrics_udf(texts: pa.Array) -> pa.Array:
            metrics = np.hstack(
                [
                    compute_metrics(split_terms(texts[chunk]))
                    for chunk in chunk_slices(texts)
                ]
            )
            return pa.StructArray.from_arrays(list(metrics), _METRIC_COLUMNS)

        metrics_col = unique_column_name(docs, "_measures")
        with_metrics = docs.withColumn(metrics_col, metrics_udf(text_or_empty(text)))
        return with_metrics.withColumns(
            {name: F.col(metrics_col)[name] for name in _METRIC_COLUMNS}
        ).drop(metrics_col)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, floored and deterministic per key and seed. Null hashes as empty."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def sample_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    min_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``percent`` of the rows that have at least ``min_words`` words, rounding the sample size down.

    Returns one row per input row: ``identity`` (the key as ``id``, and a hash of the text), the columns added by
    :meth:`ImportanceModel.weigh`, ``score``, and a 1-based ``rank`` that is null for unsampled rows. Ties are broken
    by ascending key, nulls first. Each duplicate row is a separate candidate. Null or empty text has no words and
    a weight of 0. Long texts are never truncated.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    weighted = model.weigh(
        docs.select(
            row_identity(key, text).alias("identity"), text_or_empty(text).alias("text")
        )
    )
    loss = -(F.col("weight") + gumbel_noise(F.col("identity.id"), seed))
    # Row IDs are assigned at materialization, so a later task retry cannot change them.
    tiebreaker = F.struct(
        "identity.text_hash", F.monotonically_increasing_id().alias("row")
    )
    scored = pin(
        weighted.select(
            "identity.*", *_METRIC_COLUMNS, loss.alias("loss"), tiebreaker.alias("turn")
        )
    )
    eligible = scored.filter(F.col("n_words") >= min_words)
    ranked = rank_top_k(
        eligible, ["loss", "id"], percent * eligible.count() // 100, "turn"
    )
    all_rows = ranked.unionByName(
        scored.filter(F.col("n_words") < min_words), allowMissingColumns=True
    )
    return all_rows.selectExpr(
        "struct(id, text_hash) AS identity", *_METRIC_COLUMNS, "-loss AS score", "rank"
    )


def filter_sampled(
    docs: DataFrame, rankings: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return documents selected by :func:`sample_by_importance`, with ``rank``. Duplicates share their best rank."""
    identity_col = unique_column_name(docs, "_identity")
    sampled = (
        rankings.filter("rank IS NOT NULL")
        .groupBy(F.col("identity").alias(identity_col))
        .agg(F.min("rank").alias("rank"))
    )
    keyed_docs = docs.withColumn(identity_col, row_identity(key, text)).drop("rank")
    return sparse_lookup(keyed_docs, sampled, [identity_col], "inner").drop(
        identity_col
    )
