import random

from hypothesis import given
from hypothesis import strategies as st

from foldspar.llm.license_texts import NOTICES, Template
from foldspar.llm.licenses import align, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_column

MIT = NOTICES[0]


def edit_distance(source: list[str], target: list[str]) -> int:
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(
    st.lists(st.sampled_from("abc"), min_size=3, max_size=6),
    st.lists(st.sampled_from("abcd"), max_size=12),
)
def test_alignment_finds_closest_span_and_reports_exact_edit_distances(pattern, words):
    matches = list(align(pattern, words, 2))
    min_distance = min(
        edit_distance(pattern, words[a:b])
        for b in range(len(words) + 1)
        for a in range(b + 1)
    )
    assert [edits for _, _, edits in matches[:1]] == (
        [min_distance] if min_distance <= 2 else []
    )
    assert all(
        edit_distance(pattern, words[start:end]) == edits
        for start, end, edits in matches
    )


def spans(spark, texts, *templates) -> list[list[tuple]]:
    matches_per_doc = collect_column(
        scan_licenses(documents(spark, texts), *templates), "matches", "doc_id"
    )
    return [
        [(m.label, m.start, m.end, round(m.score, 3)) for m in matches]
        for matches in matches_per_doc
    ]


def test_license_name_matches_once_at_any_offset_across_block_boundaries(spark):
    offsets = [*range(8), *range(248, 280), *range(505, 522), 60_000]
    texts = [
        prose(n, n) + " (GNU general-public\nLICENSE) " + prose(1, n % 3 * 9)
        for n in offsets
    ]
    assert spans(spark, texts) == [[("gpl", n, n + 4, 1.0)] for n in offsets]


def test_license_names_must_match_exactly_but_may_repeat_and_overlap(spark):
    texts = [
        "mit license MIT_License",
        "CC BY-NC",
        "submit license, mit licensé, GNU General free Public License",
    ]
    assert spans(spark, texts) == [
        [("mit", 0, 2, 1.0), ("mit", 2, 4, 1.0)],
        [("cc-by", 0, 2, 1.0), ("cc-by-nc", 0, 3, 1.0)],
        [],
    ]
    assert spans(spark, ["go go go"], [Template("x", "go go")]) == [
        [("x", 0, 2, 1.0), ("x", 1, 3, 1.0)]
    ]


def test_edited_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    words, n = MIT.words, len(MIT.words)
    edited_words = [
        words[0],
        "was",
        *words[2:20],
        "very",
        "kindly",
        *words[20:45],
        *words[46:],
    ]
    texts = [
        prose(0, 30) + " " + " ".join(edited_words) + " " + prose(1, 30),
        f"{MIT.text} {MIT.text}",
    ]
    assert spans(spark, texts) == [
        [("mit", 30, 31 + n, round(1 - 4 / n, 3))],
        [("mit", 0, n, 1.0), ("mit", n, 2 * n, 1.0)],
    ]


def test_alignment_includes_words_far_from_any_matching_ngram(spark):
    # This notice was deliberately reworded for the test.
    notice = """This is free, unencumbered software released to the public domain. Everyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software"""
    offsets = [0, 3, *range(225, 263), 510]
    texts = [f"{prose(n, n)} {notice} {prose(1, n % 3 * 9)}" for n in offsets]
    assert spans(spark, texts) == [[("unlicense", n, n + 24, 0.88)] for n in offsets]


def test_scan_matches_full_text_alignment(spark, as_if_large):
    # Notices are randomly corrupted for the test. The repetitive template produces bands with overlapping spans.
    rng = random.Random(0)
    templates = [*NOTICES, Template("refrain", f"{prose(7, 12)} " * 4, 0.2)]

    def corrupt_notice(template: Template) -> list[str]:
        words = template.words
        for _ in range(rng.randint(0, template.max_edits + 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["more", words[pos]]])
        return prose(rng.randrange(99), rng.choice([0, 2, 230])).split() + words

    texts = [
        [word for _ in range(3) for word in corrupt_notice(template)]
        for template in templates * 15
    ]
    expected = [
        sorted(
            (start, end, template_id, template.label, 1 - edits / len(template.words))
            for template_id, template in enumerate(templates)
            for start, end, edits in align(template.words, words, template.max_edits)
        )
        for words in texts
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    actual = collect_column(
        scan_licenses(docs.union(docs), templates), "matches", "doc_id"
    )
    assert actual[::2] == actual[1::2] == expected


def test_ngram_hits_without_alignment_do_not_match(spark):
    chunks = [
        " ".join(MIT.words[start : start + 6]) for start in range(0, len(MIT.words), 6)
    ]
    swapped = [chunks[i ^ 1] for i in range(len(chunks) // 2 * 2)]
    assert spans(spark, [" ".join(swapped), " ".join(chunks[:5])]) == [[], []]


def test_detects_every_notice(spark):
    labels = collect_column(
        scan_licenses(documents(spark, [notice.text for notice in NOTICES])),
        "labels",
        "doc_id",
    )
    assert labels == [[notice.label] for notice in NOTICES]


def test_returns_one_result_per_row_with_edge_cases_duplicates_and_null_ids(
    spark, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, "mit license", "mit license", "x apache license"]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    actual = sorted(
        (row.labels, len(row.matches), row.score)
        for row in scan_licenses(docs).collect()
    )
    assert (
        actual
        == [([], 0, 0.0)] * len(EDGE_CASE_TEXTS)
        + [(["apache"], 1, 1.0)]
        + [(["mit"], 1, 1.0)] * 2
    )
