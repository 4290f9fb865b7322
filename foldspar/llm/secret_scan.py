"""Detect secrets by matching known patterns and scoring long tokens for randomness.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are fitted on labelled
samples. A token is flagged as a secret if it is more likely under the first. The table of log-likelihood ratios
has a fixed size and is embedded as a literal, so a scan is a single projection of built-in functions.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.text import (
    ascii_lower,
    ascii_upper,
    column,
    let,
    matches,
    text_or_empty,
)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CHAR_CLASSES)
_SYMBOL = "[A-Za-z0-9+/_-]"

# Common source code words, which prevent false positives on code when the training corpus is prose.
CODE_WORDS = """
    abstract access action adapter add api application args array async attribute auth base batch block buffer build
    byte cache callback check class client code column config connection content context count create current data
    database debug default delete description directory document element enable encoding error event exception
    execution expression factory field file filter format frame function get global group handler hash header http id
    image index info init input instance interface internal item java json key length level lib limit list load local
    lock log manager map max message method min model module name network node null number object offset option
    output package parameter parse path policy pool process property public query queue range read request resource
    response result row schema security server service session set size source sql src start state static storage
    stream string system table task test text thread time type update url user util value version view window write xml
""".split()


@dataclass(frozen=True)
class Pattern:
    """A regex for one secret type. Matches are leftmost, non-overlapping, and dropped if ``group`` is too short."""

    kind: str
    regex: str
    min_length: int = 1
    group: int = 0


KNOWN_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 20),
    Pattern("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random over ordinary) for every character transition in ``ALPHABET``."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, backoff: float = 0.1) -> "RandomnessModel":
        """Fit on (sample, is_random) rows with add-one smoothing, ignoring nulls and characters outside ``ALPHABET``.

        Transition probabilities are interpolated, with weight ``backoff``, with a character-class model (lowercase,
        uppercase, digit, punctuation) so that unseen words do not look random. With no samples, all scores are 0.
        """
        bigram = F.explode(
            F.regexp_extract_all("sample", F.lit(f"(?=({_SYMBOL}{{2}}))"), 1)
        ).alias("pair")
        bigram_counts = (
            samples.select("is_random", bigram)
            .dropna()
            .groupBy("is_random", "pair")
            .count()
        )
        counts = np.ones((2, len(ALPHABET), len(ALPHABET)))
        for is_random, (first, second), n in bigram_counts.collect():
            counts[int(is_random), ALPHABET.index(first), ALPHABET.index(second)] += n

        classes = np.repeat(range(len(_CHAR_CLASSES)), list(map(len, _CHAR_CLASSES)))
        class_weights = (classes[:, None] == classes) / np.bincount(classes)[classes]
        char_probs, class_probs = (
            m / m.sum(axis=2, keepdims=True)
            for m in (counts, class_weights @ counts @ class_weights)
        )
        ordinary_log_probs, random_log_probs = np.log(
            (1 - backoff) * char_probs + backoff * class_probs
        )
        return cls(
            tuple((random_log_probs - ordinary_log_probs).round(4).ravel().tolist())
        )

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition of a token over ``ALPHABET``. Positive means random."""
        table = F.lit(np.array(self.log_ratios))

        def mean_ratio(codes: Column) -> Column:
            ratios = F.transform(
                codes, lambda code, i: table[F.get(codes, i - 1) * len(ALPHABET) + code]
            )
            return F.try_divide(
                F.aggregate(F.array_compact(ratios), F.lit(0.0), lambda a, b: a + b),
                F.size(codes) - 1,
            )

        return let(
            F.transform(
                F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
            ),
            mean_ratio,
        )


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 1000, per_doc: int = 20, text: str = "text"
) -> DataFrame:
    """Generate synthetic (sample, is_random) training rows for a corpus with no labelled secrets.

    Negatives join words in common identifier, path and heading styles: ``per_doc`` from each of at most ``max_docs``
    documents, plus ``max_docs * per_doc`` from ``CODE_WORDS``. Positives are digests in common key encodings.
    """
    spark = docs.sparkSession
    n_samples = max_docs * per_doc
    seed = F.xxhash64(text_or_empty(text))
    sampled = docs.filter(F.abs(seed / 2.0**63) <= 2 * max_docs / max(docs.count(), 1))
    sampled = (
        sampled.select(seed.alias("seed"), text_or_empty(text).alias("text"))
        .distinct()
        .sort("seed")
        .limit(max_docs)
    )
    vocabulary = matches(F.col("text"), r"(?<!\p{L})[a-z]{2,14}(?!\p{L})").alias(
        "words"
    )
    corpus_words = sampled.select("seed", vocabulary).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(per_doc)))
    )
    code_words = spark.range(n_samples).select(
        F.lit(0).alias("seed"), F.lit(CODE_WORDS).alias("words"), "id"
    )
    negatives = corpus_words.union(code_words).select(
        _random_identifier().alias("sample"), F.lit(False).alias("is_random")
    )
    return negatives.union(spark.range(n_samples).select(_random_string(), F.lit(True)))


def _pick_by_hash(options: Column, *salt: object) -> Column:
    return F.get(
        options, F.pmod(F.xxhash64("id", *salt), F.greatest(F.size(options), F.lit(1)))
    )


def _random_identifier() -> Column:
    words = [_pick_by_hash(F.col("words"), "seed", F.lit(i)) for i in range(3)]
    capitalised = [
        F.overlay(word, ascii_upper(F.left(word, F.lit(1))), 1) for word in words
    ]
    number = F.pmod(F.xxhash64("id", "seed"), F.lit(20_000)).cast("int")
    date = F.date_from_unix_date(number).cast("string")
    padding = F.repeat(_pick_by_hash(F.lit(list("+/_-0"))), 4)
    styles = [
        F.concat(padding, words[0], padding),
        F.concat(*words),
        ascii_upper(F.concat(*words)),
        F.concat(words[0], *capitalised[1:]),
        F.concat(*capitalised),
        F.concat(*capitalised, number % 100),
        F.concat_ws("_", *words),
        F.concat_ws("_", F.concat(words[0], number % 100), *words[1:]),
        ascii_upper(F.concat_ws("_", *words)),
        F.concat_ws("-", *words, date),
        F.concat_ws(
            "/", words[0], capitalised[1], words[2], F.abs(F.hash("id", "seed") % 10**9)
        ),
        F.concat_ws("+", words[0], words[1], capitalised[2]),
    ]
    return _pick_by_hash(F.array(*styles), "seed")


def _random_string() -> Column:
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    alphanumeric = F.translate(encoded, "+/=", "")
    styles = [
        digest,
        ascii_upper(digest),
        encoded,
        F.translate(encoded, "+/=", "-_"),
        alphanumeric,
    ]
    return _pick_by_hash(
        F.array(*styles, ascii_upper(alphanumeric), ascii_lower(alphanumeric))
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[Pattern] = KNOWN_PATTERNS,
    min_length: int = 20,
    min_score: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: each span's ``kind``, ``start`` and exclusive ``end``, with 0-based code point offsets.

    A token of at least ``min_length`` characters from ``ALPHABET`` is reported as ``random`` if it scores at least
    ``min_score``. Spans of different kinds may overlap; they are sorted by start, then by pattern order, with
    ``random`` last. Each row is scanned independently and in full. Null or empty text has no spans.
    """
    body = text_or_empty(text)

    def match_pattern(pattern: Pattern) -> Column:
        def meets_min_length(span: Column) -> Column:
            value = (
                F.regexp_extract(span["value"], pattern.regex, pattern.group)
                if pattern.group
                else span["value"]
            )
            return F.length(value) >= pattern.min_length

        return F.filter(_locate(body, pattern.regex), meets_min_length)

    def add_rank(spans: Column, rank: int) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"], F.lit(rank).alias("rank"), span["end"]
            ),
        )

    tokens = _locate(body, f"(?<!{_SYMBOL}){_SYMBOL}{{{min_length},}}")
    spans_by_kind = [
        *map(match_pattern, patterns),
        F.filter(tokens, lambda span: model.score(span["value"]) >= min_score),
    ]
    kinds = F.lit([*(pattern.kind for pattern in patterns), "random"])
    spans = F.concat(*map(add_rank, spans_by_kind, range(len(spans_by_kind)))).cast(
        "array<struct<start: int, rank: int, end: int>>"
    )

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return docs.withColumn("secrets", F.transform(F.sort_array(spans), label_span))


def redact_secrets(
    scanned: DataFrame, mask: str = "[SECRET]", text: str = "text"
) -> DataFrame:
    """Replace the spans found by :func:`scan_secrets` with ``mask``, merging overlapping spans."""
    spans = F.col("secrets")

    def apply_mask(inputs: Column) -> Column:
        chars = inputs["symbols"]
        max_ends = inputs["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            selected = F.transform(F.sequence(start, end - 1), lambda i: chars[i])
            return F.when(start < end, F.array_join(selected, "")).otherwise("")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(mask)),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    max_ends = _prefix_scan(spans["end"], F.greatest)
    inputs = F.struct(
        F.split(text_or_empty(text), "").alias("symbols"), max_ends.alias("reached")
    )
    return scanned.withColumn(
        text, F.when(F.size(spans) > 0, let(inputs, apply_mask)).otherwise(column(text))
    )


def _locate(text: Column, regex: str) -> Column:
    """Return (start, end, value) per match. Spark exposes no offsets, so they are summed from gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        steps = F.zip_with(
            F.split(text, regex),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )

        def build_span(value: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        spans = F.slice(
            F.zip_with(values, _prefix_scan(steps, F.try_add), build_span),
            1,
            F.size(values),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(matches(text, regex), add_offsets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers by stride doubling. Appending would be quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        updated = F.transform(
            totals,
            lambda x, i: combine(x, F.coalesce(F.get(totals, i - stride), F.lit(0))),
        )
        return F.when(stride < F.size(totals), updated).otherwise(totals)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, scan_step)
