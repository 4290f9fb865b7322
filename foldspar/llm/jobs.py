"""Jobs that run each corpus operator with production settings on the full ``documents`` table of a directory.

The ``.sql`` files next to this module are DuckDB equivalents for the leading result columns that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.llm.exact_dedup import find_exact_duplicates
from foldspar.llm.language import LanguageIdentifier
from foldspar.llm.license_texts import FAMILY_NAMES
from foldspar.llm.licenses import scan_licenses
from foldspar.llm.line_dedup import drop_repeated_lines
from foldspar.llm.minhash import Similarity
from foldspar.llm.mixing import Mix, plan_mix, repeating_weights
from foldspar.llm.near_dedup import find_near_duplicates
from foldspar.llm.packing import Conflicts, pack_documents
from foldspar.llm.pii import derive_corpus_secret, replace_personal_data
from foldspar.llm.quality import evaluate_quality
from foldspar.llm.resampling import HashedNgrams, ImportanceModel, sample_by_importance
from foldspar.llm.search import Bm25, search
from foldspar.llm.secret_scan import (
    KNOWN_PATTERNS,
    RandomnessModel,
    generate_labelled_samples,
    scan_secrets,
)
from foldspar.llm.sharding import ShardTable, write_shards
from foldspar.llm.text import text_or_empty, word_count
from foldspar.operators.materialize import pin, spread
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEQUENCE_WORDS = 2048
SEQUENCE_CONFLICTS = Conflicts(max_sources=4)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, shards: int = 64
) -> DataFrame:
    """Write the documents as shards with a manifest, and return each document's shard assignment."""
    shard_table = ShardTable.fill(f"shard-{shard_id:05}" for shard_id in range(shards))
    sharded = write_shards(
        read_table(spark, data_dir, "documents"), shard_table, Workspace(spark, out_dir)
    )
    return sharded.select("doc_id", "slot", "shard")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and ``kept`` flag. ``base_failed`` flags too-short or repetitive text."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, base_failed, "kept", failed_rules
    )


def surrogate_texts(
    spark: SparkSession, data_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Replace the PII in each text with surrogates. Without a ``secret``, the key is derived from the corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    replaced = replace_personal_data(
        docs, secret.encode() if secret else derive_corpus_secret(docs)
    )
    return replaced.withColumn("n_entities", F.size("entities").cast("bigint"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The base columns cover only name matches for the four main families."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "matches",
    )


def plan_source_mix(
    docs: DataFrame, budgets: tuple[float, ...] = (1.0,), size: Column | None = None
) -> Mix:
    """Plan the production mix: source weights cycle through 1, 2 and 3, with at most three epochs per source."""
    return plan_mix(
        docs, repeating_weights(docs, SOURCE_WEIGHTS), budgets, MAX_EPOCHS, size=size
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix and to its nested 10% pilot mix."""
    size = F.col("size")
    doc_sizes = pin(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count(text_or_empty("text")).alias("size")
        )
    )
    mix = plan_source_mix(doc_sizes, (0.1, 1.0), size)
    copy_counts = mix.count_copies(
        mix.count_copies(doc_sizes, 0.1).withColumn(
            "pilot_taken", F.col("copies") * size
        ),
        1.0,
    )
    sampled_words = (F.col("copies") * size).alias("taken")
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "pilot_taken",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("identity")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def sequence_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in 2,048-word sequences, each with at most four sources and no duplicates."""
    return pack_documents(
        _read_documents(spark, data_dir), SEQUENCE_WORDS, SEQUENCE_CONFLICTS
    ).drop("text_hash")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = _read_documents(spark, data_dir)
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicates into connected components, linking texts that share ``percent`` of 5-word shingles."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), Similarity(percent)
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def importance_sample(
    spark: SparkSession, data_dir: str, *, percent: int = 10, seed: int = 2024
) -> DataFrame:
    """Weight each document by its unigram similarity to ``benchmark``, and rank the sampled documents."""
    docs = _read_documents(spark, data_dir)
    unigrams = HashedNgrams(shortest=1, longest=1, buckets=10_000)
    model = ImportanceModel.fit(
        docs, read_table(spark, data_dir, "benchmark"), unigrams
    )
    scored = sample_by_importance(docs, model, percent, min_words=20, seed=seed)
    return scored.select(
        F.col("identity.id").alias("doc_id"), "n_features", "weight", "score", "rank"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` BM25 matches for each ``benchmark`` item, as contamination candidates."""
    queries = read_table(spark, data_dir, "benchmark")
    return search(
        _read_documents(spark, data_dir), queries, k, Bm25(k1_tenths=8, b_percent=90)
    )


JOBS = (
    document_shards,
    quality_report,
    surrogate_texts,
    license_report,
    source_mix,
    exact_duplicates,
    document_languages,
    sequence_placements,
    secret_report,
    near_duplicates,
    importance_sample,
    repeated_lines,
    benchmark_matches,
)
