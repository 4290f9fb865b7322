import random
from collections import Counter

import pytest

from foldspar.llm.quality import Rule, drop_low_quality, evaluate_quality, read_rules
from foldspar.operators.materialize import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_column


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#😀   \n\n\r", k=length)) for length in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *random_texts,
        prose(1, 150_000) + " " + prose(1, 50_000),
    ]
    evaluated = evaluate_quality(documents(spark, texts)).orderBy("doc_id")
    actual = evaluated.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, actual)) == list(map(plain_counts, texts))


def test_letter_word_and_ellipsis_line_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*"aé𝐀1😀.…  \n\r\t", "..."], k=length))
        for length in range(300)
    ]
    rows = evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.n_letter_words == sum(
            any(map(str.isalpha, word)) for word in split_words(text)
        )
        assert row.n_ellipsis_lines == sum(
            line.rstrip().endswith(("...", "…")) for line in text.split("\n")
        )


def test_default_rules_flag_low_quality_text_and_accept_prose(spark):
    clean = prose(0, 120)
    lines = [prose(seed, 12) for seed in range(10)]
    failing_texts = {
        "too_short": prose(1, 49),
        "word_length": clean.replace("a", "a" * 20),
        "symbols": clean.replace(" of ", " of ### "),
        "capitals": clean.upper(),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(clean.split())),
        "few_stop_words": " ".join(word for word in clean.split() if len(word) > 3),
        "repeated_words": f"{clean} {clean}",
        "repeated_lines": clean + "\nok" * 4,
        "repeated_line_text": "\n".join(lines[:6] + lines[:4]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    evaluated = evaluate_quality(
        documents(spark, [*failing_texts.values(), prose(1, 50), "\n".join(lines)])
    )
    failed_rules = collect_column(evaluated, "failed_rules", "doc_id")
    assert all(
        name in names for name, names in zip(failing_texts, failed_rules)
    ) and failed_rules[len(failing_texts) :] == [[], []]


def test_rules_from_table_use_inclusive_bounds_and_skip_zero_denominators(spark):
    schema = "name string, count string, per string, at_least double, at_most double"
    rules = read_rules(
        create_small_dataframe(
            spark, [("noisy", "n_symbols", "n_words", None, 0.5)], schema
        )
    )
    docs = documents(spark, ["a #", "# #", None])
    assert collect_column(evaluate_quality(docs, rules), "kept", "doc_id") == [
        True,
        False,
        True,
    ]
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="n_typos"):
        Rule("typos", "n_typos")


def test_filtering_leaves_rows_unchanged_and_uses_no_shuffle_or_udfs(spark, workspace):
    texts = [prose(0), prose(0), prose(1), None]
    docs = workspace.write(
        "docs",
        with_conflicting_columns(documents(spark, texts, [None], ids=[1, 1, None, 2])),
    )
    assert Counter(drop_low_quality(docs).collect()) == Counter(
        docs.filter("text IS NOT NULL").collect()
    )
    evaluated = evaluate_quality(docs)
    assert (
        sorted((row.kept, row["_verdict"]) for row in evaluated.collect())
        == [(False, "mine")] + [(True, "mine")] * 3
    )
    plan = evaluated._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Generate", "Python", "Arrow"))


def test_stop_word_rule_is_skipped_for_languages_without_a_stop_word_list(spark):
    text = " ".join(word for word in prose(0, 120).split() if len(word) > 3)
    docs = create_small_dataframe(
        spark,
        [(lang, text) for lang in ("fi", "tr", "en", "pt-BR", None)],
        "lang string, text string",
    )
    assert [row.lang for row in drop_low_quality(docs).collect()] == ["fi", "tr"]
    assert drop_low_quality(docs.drop("lang")).isEmpty()
    assert drop_low_quality(
        docs.filter("lang = 'fi'"), stop_words={"fi": ["ja", "on"]}
    ).isEmpty()
