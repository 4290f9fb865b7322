"""Synthetic test documents and pure-Python reference implementations of the corpus operators."""

import itertools
import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.operators.materialize import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names the operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    id kept score size weight target copies budget slot shard digest node bucket identity text_hash words hash
    start length position template n_words entities secrets _salt _key_0 _verdict _identity _row _plan _source a.b
    rank loss turn key n_features _measures n_lines n_dropped keep _keep line lines piece item query norm terms
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a b c\x1cd\x85e",
    "😀 é ß İ K\x00",
    "x y x y x y x y\n\nx y",
]


def prose(seed: int, length: int = 80) -> str:
    """Generate text from random pseudowords mixed with English stop words."""
    rng = random.Random(seed)
    pseudowords = (
        "".join(rng.choices("bdklmnrst", k=1) + rng.choices("aeioulnr", k=5))
        for _ in range(length)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else word
        for word in pseudowords
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence,
    sources: Sequence = ("web",),
    ids: Sequence = (),
) -> DataFrame:
    rows = zip(
        ids or itertools.count(),
        texts,
        itertools.repeat("en"),
        itertools.cycle(sources),
    )
    return create_small_dataframe(spark, list(rows), SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def terms_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def shingles_of(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(
    texts: Sequence[str | None], threshold_pct: int
) -> list[int]:
    """Label each text with the lowest index in its connected component of the Jaccard similarity graph."""
    shingle_sets, labels = list(map(shingles_of, texts)), list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
            and labels[i] != labels[j]
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels
