"""Deduplicate lines across documents, such as menus and footers, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes, range-partitioned by hash and sorted by document and position, so a single pass
over each partition sees a line's first occurrence before its duplicates. The result is a compressed bitmap of the lines
to keep in each document, which can be stored alongside the corpus and applied at read time.

A bitmap has one bit per line, packed into 64-bit words, least significant bit first. It is run-length encoded as an
array of (``full``, ``bits``): a count of all-ones words, followed by a word with at least one zero. All bits after the
last entry are implicitly ones, so an unchanged text has no entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.llm.rows import row_identity, sparse_lookup
from foldspar.llm.text import ascii_lower, column, let, text_or_empty
from foldspar.operators.joins import hot_key_hashes, unique_column_name
from foldspar.operators.materialize import pin, release
from foldspar.session import get_shuffle_partitions

MIN_CHARS = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD_BITS = 64
_LINE_KEYS = ["hash", "check"]
_DOCUMENT_KEYS = ["id", "text_hash"]


def _split_lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _line_occurrences(
    docs: DataFrame, min_chars: int, key: str, text: str
) -> DataFrame:
    """Return the hash, document and position of every line long enough to be deduplicated."""
    trimmed_lines = F.transform(
        _split_lines(text), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    doc_lines = docs.select(
        row_identity(key, text).alias("identity"), trimmed_lines.alias("lines")
    )
    # posexplode_outer avoids an inferred filter on the array, which would make Spark split every text twice.
    lines = doc_lines.select(
        "identity", F.posexplode_outer("lines").alias("position", "line")
    )
    line = F.col("line")
    # For ASCII-only lines, the built-in lower() is equivalent and much faster.
    lowercased = F.when(
        F.octet_length(line) == F.length(line), F.lower(line)
    ).otherwise(ascii_lower(line))
    normalized = lines.filter(F.length(line) >= min_chars).withColumn(
        "line", lowercased
    )
    return normalized.selectExpr(
        "xxhash64(line) AS hash", "xxhash64(1, line) AS check", "identity.*", "position"
    )


def _salt_frequent_lines(occurrences: DataFrame) -> DataFrame:
    """Salt lines too frequent for one task, replicating each line's first occurrence to every salt bucket."""
    [hot_hashes] = hot_key_hashes(occurrences, [_LINE_KEYS])
    if not hot_hashes:
        return occurrences.withColumn("piece", F.lit(0))
    is_hot = F.xxhash64(*_LINE_KEYS).isin(hot_hashes)
    num_salts = get_shuffle_partitions(occurrences.sparkSession)
    first_rows = (
        occurrences.filter(is_hot)
        .groupBy(*_LINE_KEYS)
        .agg(F.min(F.struct(*_DOCUMENT_KEYS, "position")).alias("first"))
    )
    replicas = first_rows.select(
        *_LINE_KEYS,
        "first.*",
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("piece"),
    )
    salt = F.when(
        is_hot, F.pmod(F.hash(*_DOCUMENT_KEYS, "position"), F.lit(num_salts))
    ).otherwise(0)
    return occurrences.withColumn("piece", salt).unionByName(replicas)


def _duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each line outside the first document that contains it."""
    partition_keys = [*_LINE_KEYS, "piece"]
    sort_keys = [*_DOCUMENT_KEYS, "position"]
    partitioned = (
        _salt_frequent_lines(occurrences)
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, *sort_keys)
    )
    # The data is already partitioned and sorted for this window, so it adds no shuffle or sort.
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_first_doc = partitioned.withColumns(
        {f"first_{name}": F.first(name).over(window) for name in _DOCUMENT_KEYS}
    )
    return with_first_doc.filter(
        "NOT (id <=> first_id AND text_hash = first_text_hash)"
    ).select(*sort_keys)


def _build_keep_bitmaps(duplicates: DataFrame) -> DataFrame:
    word_expr = f"int(position DIV {_WORD_BITS}) AS word"
    mask_expr = f"shiftleft(1L, position % {_WORD_BITS})"
    words = duplicates.groupBy(*_DOCUMENT_KEYS, F.expr(word_expr)).agg(
        F.expr(f"~bit_or({mask_expr}) AS bits")
    )
    words_by_doc = words.groupBy(*_DOCUMENT_KEYS).agg(
        F.expr("sort_array(collect_list(struct(word, bits))) AS words")
    )
    entry_expr = (
        "struct(own.word - coalesce(get(words, at - 1).word, -1) - 1 AS full, own.bits)"
    )
    return words_by_doc.selectExpr(
        "struct(id, text_hash) AS identity",
        f"transform(words, (own, at) -> {entry_expr}) AS keep",
    )


def find_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return a ``keep`` bitmap, keyed by ``identity``, for every document with lines to drop.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line with at least ``min_chars``
    characters is kept only in the document with the smallest key (nulls first), including any repeats within that
    document. Rows with the same key and text count as one document; different texts with the same key are ordered by
    hash. A null or empty text counts as one empty line, and there is no limit on the number of lines per text.
    """
    occurrences = pin(_line_occurrences(docs, min_chars, key, text))
    bitmaps = pin(_build_keep_bitmaps(_duplicate_occurrences(occurrences)))
    release(occurrences)
    return bitmaps


def filter_by_bitmap(items: Column, bitmap: Column) -> Column:
    """Return the array elements whose bits are set, in linear time."""

    def filter_items(words: Column) -> Column:
        def is_set(_: Column, i: Column) -> Column:
            return (
                F.bit_get(
                    F.coalesce(F.get(words, (i / _WORD_BITS).cast("int")), F.lit(-1)),
                    i % _WORD_BITS,
                )
                == 1
            )

        return F.filter(items, is_set)

    decoded_runs = F.transform(
        bitmap,
        lambda run: F.concat(
            F.array_repeat(F.lit(-1), run["full"]), F.array(run["bits"])
        ),
    )
    return let(F.flatten(decoded_runs), filter_items)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter each text's lines by its bitmap, and add ``n_lines`` (the original count) and ``n_dropped``.

    All rows are preserved. A text without a bitmap is unchanged, even if null. One with all lines dropped becomes empty.
    """
    identity_col = unique_column_name(docs, "_identity")
    keep_col = unique_column_name(docs, "_keep")
    keyed_docs = docs.withColumn(
        identity_col, row_identity(key, text).cast(bitmaps.schema["identity"].dataType)
    )
    joined = sparse_lookup(
        keyed_docs,
        bitmaps.select("identity", "keep").toDF(identity_col, keep_col),
        [identity_col],
    )
    num_dropped = F.aggregate(
        keep_col, F.lit(0), lambda acc, run: acc + _WORD_BITS - F.bit_count(run["bits"])
    )
    filtered_text = F.array_join(
        filter_by_bitmap(_split_lines(text), F.col(keep_col)), "\n"
    )
    output_cols = {
        text: F.when(F.isnull(keep_col), column(text)).otherwise(filtered_text),
        "n_lines": F.size(_split_lines(text)).cast("bigint"),
        "n_dropped": F.coalesce(num_dropped, F.lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_cols).drop(identity_col, keep_col)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate lines by running :func:`find_repeated_lines` followed by :func:`apply_bitmaps`."""
    return apply_bitmaps(
        docs, find_repeated_lines(docs, min_chars, key, text), key, text
    )
