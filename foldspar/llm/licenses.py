"""Detect licenses in documents using k-gram matching and diagonal voting.

Documents are joined to license templates on the hashes of their word k-grams. Each hit votes for a diagonal:
its position in the document minus its position in the template. An exact copy of a template puts all its votes
on one diagonal. Insertions and deletions shift later votes to nearby diagonals, so these are merged into bands.
Bands with enough votes are verified by word-level alignment against the template.

Vote rows do not include the words. These are fetched afterwards, from only the blocks that a candidate span covers.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.llm.bloom import bloom_prefilter
from foldspar.llm.license_texts import SEPARATOR, TEMPLATES, WORD, Template
from foldspar.llm.rows import map_rows, row_identity, sparse_lookup
from foldspar.llm.text import ascii_lower, let, matches, text_or_empty, word_count
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, release, create_small_dataframe

# Limits the size of the broadcast k-gram table.
MAX_TEMPLATE_WORDS = 1_000_000

_BLOCK_WORDS = 256

_MATCH_SCHEMA = "template int, label string, start bigint, end bigint, score double"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    kgram_size: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``n_words``, ordered license ``matches``, sorted ``labels`` and highest ``score``.

    Each match has zero-based ``start`` and exclusive ``end`` word offsets, the ``template`` index, its ``label``,
    and a ``score`` of 1 - edits / template word count. Different templates may match the same words.
    Rows with no match, including null or empty texts, get two empty lists and a score of 0. Duplicate rows each
    get the same result.
    """
    lengths = [len(template.words) for template in templates]
    if not 0 < sum(lengths) <= MAX_TEMPLATE_WORDS or kgram_size < 1:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all, and a k-gram at least one"
        )
    # Templates shorter than one k-gram all use the shortest template's length as k.
    widths = [
        kgram_size if length >= kgram_size else min(lengths) for length in lengths
    ]
    template_rows = [
        (i, template.text, widths[i], lengths[i], template.max_edits)
        for i, template in enumerate(templates)
    ]
    templates_df = create_small_dataframe(
        docs.sparkSession,
        template_rows,
        "template int, text string, k int, length int, max_edits int",
    )
    template_kgrams = (
        _hash_kgrams(templates_df, widths).filter("width = k").drop("width")
    )

    texts = docs.select(
        row_identity(key, text).alias("identity"), text_or_empty(text).alias("text")
    )
    votes = _hash_kgrams(texts, widths).join(
        F.broadcast(template_kgrams.withColumnRenamed("position", "offset")), "hash"
    )
    span_blocks = pin(_candidate_span_blocks(_bands(votes)))
    spans = _verify(_extract_span_words(span_blocks, texts), templates)
    match = F.struct("start", "end", "template", "label", "score")
    doc_matches = pin(
        spans.groupBy("identity").agg(
            F.sort_array(F.collect_set(match)).alias("matches")
        )
    )
    release(span_blocks)

    word_counts = texts.select(
        "identity", word_count(F.col("text"), WORD).alias("n_words")
    )
    matches_or_empty = F.coalesce("matches", F.array())
    return lookup(word_counts, doc_matches, ["identity"]).select(
        F.col("identity.id").alias(key),
        "n_words",
        matches_or_empty.alias("matches"),
        F.sort_array(F.array_distinct(matches_or_empty["label"])).alias("labels"),
        F.zeroifnull(F.array_max(matches_or_empty["score"])).alias("score"),
    )


def _split_into_blocks(texts: DataFrame, overlap: int = 0) -> DataFrame:
    """Split ``text`` into one lowercase ``words`` string per ``block``, plus ``overlap`` words from the next block."""
    word_pattern = f"(?:{WORD}+{SEPARATOR}*+)"

    def add_overlap(blocks: Column) -> Column:
        def extend_block(block: Column, index: Column) -> Column:
            next_prefix = F.regexp_extract(
                F.get(blocks, index + 1), f"{word_pattern}{{0,{overlap}}}+", 0
            )
            return F.concat_ws("", block, next_prefix)

        return F.transform(blocks, extend_block)

    passthrough_cols = texts.drop("text").columns
    blocks = let(
        matches(ascii_lower(F.col("text")), f"{word_pattern}{{1,{_BLOCK_WORDS}}}+"),
        add_overlap,
    )
    return texts.select(*passthrough_cols, F.posexplode(blocks).alias("block", "words"))


def _hash_kgrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per k-gram of ``text``, with its ``position``, ``width`` and ``hash``.

    The text is first split into overlapping blocks to avoid holding a whole document's words in one row.
    """
    widths, words, offset = sorted(set(widths)), F.col("words"), F.col("at")
    blocks = _split_into_blocks(texts, widths[-1] - 1).withColumn(
        "words", matches(words, WORD)
    )
    starts = blocks.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(0), F.least(F.size(words), F.lit(_BLOCK_WORDS)) - 1)
        ),
    )
    kgrams = starts.withColumn("width", F.explode(F.lit(widths))).filter(
        offset + F.col("width") <= F.size(words)
    )
    hashes = [
        F.when(F.col("width") == k, F.xxhash64(*[words[offset + i] for i in range(k)]))
        for k in widths
    ]
    position = F.col("block").cast("bigint") * _BLOCK_WORDS + offset
    return kgrams.withColumns(
        {"position": position, "hash": F.coalesce(*hashes, F.lit(0))}
    ).drop("block", "words", "at")


def _bands(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return match bounds (``start``, ``end``) for those with enough votes."""
    group_keys = ["identity", "template", "k", "length", "max_edits"]
    vote_count = F.size(F.collect_set("position")).alias("votes")
    diagonals = votes.groupBy(*group_keys, F.expr("position - offset AS diagonal")).agg(
        vote_count
    )
    window = Window.partitionBy("identity", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    with_band_ids = diagonals.withColumn("breaks", is_new_band).withColumn(
        "band", F.count_if("breaks").over(window)
    )
    bands = with_band_ids.groupBy(*group_keys, "band").agg(
        F.sum("votes").alias("votes"),
        F.expr("greatest(min(diagonal) - max_edits, 0)").alias("start"),
        F.expr("max(diagonal) + length + max_edits").alias("end"),
    )
    # Each edit invalidates at most k of a template's k-grams.
    return bands.filter("votes >= length - k + 1 - k * max_edits").select(
        "identity", "template", "start", "end"
    )


def _candidate_span_blocks(bands: DataFrame) -> DataFrame:
    """Return one row per ``block`` of each candidate span.

    Overlapping bands of the same template are merged into one span; otherwise each would report part of the same match.
    """
    group_keys = ["identity", "template"]
    window = Window.partitionBy(*group_keys).orderBy("end")
    is_new_span = F.col("start") >= F.lag("end").over(window)
    with_span_ids = bands.withColumn("breaks", is_new_span).withColumn(
        "span", F.count_if("breaks").over(window)
    )
    spans = with_span_ids.groupBy(*group_keys, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    block_ids = F.expr(
        f"sequence(int(start div {_BLOCK_WORDS}), int((end - 1) div {_BLOCK_WORDS}))"
    )
    return spans.drop("span").withColumn("block", F.explode(block_ids))


def _extract_span_words(span_blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each span's ``words``, beginning at ``start``. Group size is bounded by a single document."""
    blocks = _split_into_blocks(bloom_prefilter(texts, span_blocks, ["identity"]))
    block_start = F.col("block").cast("bigint") * _BLOCK_WORDS
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + _BLOCK_WORDS)
    words = F.slice(
        matches(F.col("words"), WORD),
        (start - block_start + 1).cast("int"),
        (end - start).cast("int"),
    )
    sorted_slices = F.sort_array(F.collect_set(F.struct("block", words.alias("words"))))
    joined = sparse_lookup(blocks, span_blocks, ["identity", "block"], "inner")
    return joined.groupBy("identity", "template", "start").agg(
        F.flatten(sorted_slices["words"]).alias("words")
    )


def _verify(candidates: DataFrame, templates: Sequence[Template]) -> DataFrame:
    template_specs = [
        (template.label, template.words, template.max_edits) for template in templates
    ]

    def verify_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for identity, template_id, span_start, words in rows:
            label, template_words, max_edits = template_specs[template_id]
            for start, end, edits in align(template_words, words, max_edits):
                yield identity, template_id, label, span_start + start, span_start + end, 1 - edits / len(
                    template_words
                )

    return map_rows(
        candidates,
        verify_rows,
        f"identity {candidates.schema['identity'].dataType.simpleString()}, {_MATCH_SCHEMA}",
    )


def align(
    template_words: Sequence[str], words: Sequence[str], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, edits) for matches within ``max_edits``, fewest edits first. Only exact matches may overlap."""
    # Encode each edit-distance cell as edits * edit_cost + start, so the minimum also tracks the path's start offset.
    edit_cost = len(words) + 1
    words = np.array(words, object)
    costs = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for template_word in template_words:
        next_costs = costs + edit_cost
        np.minimum(
            next_costs[1:],
            costs[:-1] + edit_cost * (words != template_word),
            out=next_costs[1:],
        )
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    edits, starts = np.divmod(costs, edit_cost)
    is_matched = np.zeros(edit_cost, bool)
    for end in sorted(
        np.flatnonzero(edits <= max_edits).tolist(), key=lambda end: edits[end]
    ):
        if edits[end] == 0 or not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            yield int(starts[end]), end, int(edits[end])
