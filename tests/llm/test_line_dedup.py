import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldspar.llm import line_dedup
from foldspar.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    find_repeated_lines,
)
from foldspar.operators.materialize import pin
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, collect_column, settings

FOOTER = "All rights reserved"


def reference_line_dedup(texts) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def run_line_dedup(docs) -> list[tuple]:
    return list(
        map(
            tuple,
            drop_repeated_lines(docs)
            .select("doc_id", "text", "n_lines", "n_dropped")
            .collect(),
        )
    )


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_SETTINGS])
def test_line_dedup_matches_reference(spark, changes):
    rng = random.Random(5)
    line_pool = [
        *(f"Shared line {n}" for n in range(30)),
        "short",
        "",
        "ÉCOLE D'ÉTÉ",
        "école d'été",
        "École d'ÉtÉ",
    ]
    line_pool += [
        f" \t{FOOTER.upper()}\r",
        FOOTER,
        f"\xa0{FOOTER}",
        "😀" * 9,
        "😀" * 10,
        " " * 20 + "123456789",
    ]
    texts = [
        "\n".join(
            rng.choices([*line_pool, f"a line of text {n}"], k=rng.choice([1, 5, 200]))
        )
        for n in range(120)
    ]
    long_text = "\n".join(
        FOOTER if n % 9000 == 63 else f"line number {n % 70_000}" for n in range(80_000)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *texts,
        long_text,
        long_text,
        "x" * 500_000,
        "X" * 500_000,
    ]
    with settings(spark, changes):
        assert sorted(
            run_line_dedup(
                with_conflicting_columns(documents(spark, texts)).repartition(3)
            )
        ) == reference_line_dedup(texts)


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    texts = [f"{FOOTER}\nonly in number 4"] * 2 + [f"{FOOTER}\n{FOOTER}"] * 2
    expected = {(4, "only in number 4", 2, 1): 2, (None, texts[2], 2, 0): 2}
    assert (
        Counter(run_line_dedup(documents(spark, texts, ids=[4, 4, None, None])))
        == expected
    )


def test_stored_bitmaps_omit_all_ones_words_and_can_be_applied_later(spark, workspace):
    lines = [FOOTER if n in (1, 640, 703) else f"line number {n}" for n in range(1000)]
    docs = documents(spark, [FOOTER, "\n".join(lines)]).withColumn(
        "doc_id", F.col("doc_id").cast("int")
    )
    bitmaps = workspace.write("bitmaps", find_repeated_lines(docs))
    [row] = bitmaps.collect()
    assert (row.identity.id, list(map(tuple, row.keep))) == (
        1,
        [(0, ~0b10), (9, 2**63 - 2)],
    )
    assert collect_column(apply_bitmaps(docs, bitmaps), "n_dropped", "doc_id") == [0, 3]


def test_skewed_line_is_spread_across_partitions_with_one_shuffle_and_no_udfs(
    spark, as_if_large
):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{FOOTER}\\nline number ', id) AS text"
    )
    duplicates = line_dedup._duplicate_occurrences(
        pin(line_dedup._line_occurrences(docs, 10, "doc_id", "text"))
    )
    partition_sizes = Counter(
        row[0] for row in duplicates.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 5999 and max(partition_sizes.values()) < 3000
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (duplicates, drop_repeated_lines(docs))
    ]
    assert plans[0].count("rangepartitioning") == 1 and plans[0].index(
        "Exchange"
    ) == plans[0].index("Exchange range")
    assert not any(name in plan for plan in plans for name in ("Python", "Arrow"))


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(documents(spark, [])) == []
