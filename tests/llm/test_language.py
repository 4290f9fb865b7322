import random

import numpy as np
import pytest

from foldspar.llm import language
from foldspar.llm.language import LanguageIdentifier
from foldspar.llm.subwords import hash_subwords
from foldspar.operators.materialize import create_small_dataframe
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_column, to_pandas

# Three synthetic languages. The first two share half their syllables.
SYLLABLES = {
    "aa": "ka lo mi nu ra te",
    "bb": "ka lo mi sha vor qui",
    "cc": "да не по ру сто ви",
}


def make_sentence(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_sentence(lang, seed, 1 + seed % 90), lang)
        for lang in SYLLABLES
        for seed in range(300)
    ]
    return create_small_dataframe(
        spark,
        [*rows, (None, "xx"), ("12 34", "yy"), ("kalo", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled)


def test_subwords_are_character_ngrams_with_word_boundary_markers():
    assert (
        len(hash_subwords("abc", 20)) == 3 + 4 + 3 + 2
        and len(hash_subwords("1 + 2", 20)) == len(hash_subwords("", 20)) == 0
    )
    assert sorted(hash_subwords("Abc,  dé!", 20)) == sorted(
        [*hash_subwords("abc", 20), *hash_subwords("DÉ", 20)]
    )


def test_classifies_unseen_texts_with_calibrated_scores(spark, identifier):
    cases = [
        (lang, seed, n_words)
        for lang in SYLLABLES
        for seed in range(1000, 1200)
        for n_words in (1, 2, 40)
    ]
    predictions = to_pandas(
        identifier.predict(documents(spark, [make_sentence(*case) for case in cases])),
        "doc_id",
    )
    is_correct = predictions.lang_pred == [case[0] for case in cases]
    is_long = np.array([case[2] == 40 for case in cases])
    assert identifier.languages == ("aa", "bb", "cc")
    assert is_correct[is_long].all() and predictions.accepted[is_long].all()
    assert predictions.score[~is_long].mean() == pytest.approx(
        is_correct[~is_long].mean(), abs=0.05
    )
    assert (
        is_correct[predictions.accepted].mean()
        > is_correct[~predictions.accepted].mean() + 0.2
    )


def test_unknown_script_is_rejected_and_text_without_letters_is_undetermined(
    spark, identifier
):
    docs = with_conflicting_columns(
        documents(spark, ["αυτό δεν το έμαθε ποτέ κανείς", None, "", "12 + 😀 _"])
    )
    unknown, *undetermined = identifier.predict(docs).orderBy("doc_id").collect()
    assert unknown.lang_pred in SYLLABLES and not unknown.accepted
    assert {(row.lang_pred, row.score, row.accepted) for row in undetermined} == {
        ("und", 0.0, False)
    }


def test_long_texts_are_scored_without_truncation(spark, identifier):
    texts = [
        make_sentence("aa", 0, 30_000) + " " + make_sentence("cc", 0, 120_000),
        "shavor" * 50_000,
    ]
    assert collect_column(
        identifier.predict(documents(spark, texts)), "lang_pred", "doc_id"
    ) == ["cc", "bb"]


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(labelled):
    df = labelled.where("lang IN ('aa', 'bb', 'cc')")
    sample = language._sample(df, 9000)
    assert 9000 <= sum(len(text) for _, _, text in sample) < 9000 + 3 * 800
    assert language._sample(df.union(df).repartition(5), 9000) == sample


def test_sample_size_stays_bounded_with_long_texts(spark, monkeypatch):
    df = create_small_dataframe(
        spark,
        [(make_sentence(lang, 0, 60_000), lang) for lang in SYLLABLES],
        "text string, lang string",
    )
    sample_fn, sampled = language._sample, []
    monkeypatch.setattr(
        language, "_sample", lambda *args: sampled.extend(sample_fn(*args)) or sampled
    )
    model = LanguageIdentifier.fit(df, sample_chars=60_000, passage_chars=500)
    assert 60_000 <= sum(len(text) for _, _, text in sampled) <= 60_000 + 3 * 500
    docs = documents(spark, [make_sentence(lang, 1, 40) for lang in SYLLABLES])
    assert collect_column(model.predict(docs), "lang_pred", "doc_id") == list(SYLLABLES)


def test_save_and_load_preserves_predictions(spark, identifier, workspace):
    identifier.save(workspace)
    docs = documents(spark, ["kalo mi", "шла"])
    assert (
        LanguageIdentifier.load(workspace).predict(docs).collect()
        == identifier.predict(docs).collect()
    )


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", ("und", 0.0)), ("lang = 'cc'", ("cc", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, labelled, condition, expected):
    row = (
        LanguageIdentifier.fit(labelled.where(condition))
        .predict(documents(spark, ["kalo"]))
        .first()
    )
    assert (row.lang_pred, row.score) == expected
