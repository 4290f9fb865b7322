"""All keys, tokens and passwords in this file are made up for the tests."""

import inspect
import math
import random
import re
import string

import pyspark.sql.types
import pytest
from pyspark.ml import classification
from pyspark.sql import functions as F

from foldspar.llm.secret_scan import (
    ALPHABET,
    RandomnessModel,
    generate_labelled_samples,
    redact_secrets,
    scan_secrets,
)
from foldspar.operators.materialize import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_column

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        generate_labelled_samples(
            documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(50))])
        )
    )


def test_known_patterns_match_reference_regex_on_edge_case_random_and_long_texts(
    spark, model
):
    parts = [
        "token",
        "API_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "abcdef012345",
        "AKIA",
        "ABCD1234",
        "x",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        *("".join(rng.choices(parts, k=k)) for k in [*range(300), 300_000]),
    ]
    actual = collect_column(
        scan_secrets(with_conflicting_columns(documents(spark, texts)), model),
        "secrets",
        "doc_id",
    )
    assert [
        [tuple(span) for span in spans if span.kind != "random"] for spans in actual
    ] == list(map(plain_spans, texts))


def test_score_is_mean_log_likelihood_ratio_of_markov_chains(spark):
    samples = [("ab ab", True), ("aa", False), (None, True), ("ab", None)]
    fitted = RandomnessModel.fit(
        create_small_dataframe(spark, samples, "sample string, is_random boolean"),
        backoff=0,
    )
    ab_log_ratio = math.log(3 / (len(ALPHABET) + 2)) - math.log(1 / (len(ALPHABET) + 1))
    assert spark.range(1).select(fitted.score(F.lit("abb"))).first()[
        0
    ] == pytest.approx(ab_log_ratio / 2, abs=1e-3)


def test_flags_unseen_random_keys_but_not_real_identifiers(spark, model):
    def get_flagged(tokens: list[str]) -> list[str]:
        scanned_df = scan_secrets(documents(spark, tokens), model, patterns=[])
        return collect_column(scanned_df.filter("size(secrets) > 0"), "text", "doc_id")

    rng = random.Random(0)
    alphabets = [
        ALPHABET,
        string.ascii_letters,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in alphabets
        for _ in range(200)
    ]
    members = [
        member
        for module in (classification, pyspark.sql.types)
        for _, member in inspect.getmembers(module)
    ]
    names = sorted(
        {
            name
            for obj in [F, classification, *members]
            for name in dir(obj)
            if len(name) >= 20
        }
    )
    assert len(get_flagged(keys)) > 0.98 * len(keys)
    assert (
        len(names) > 100
        and get_flagged(
            [*names, "12345678901234567890123", "-" * 40, "=" * 40, "_" * 40]
        )
        == []
    )


def test_assigned_value_is_scored_without_variable_name(spark, model):
    scanned_df = scan_secrets(
        documents(spark, ["application_session_identifier=x7Kq2Zp9Vb4Lw8Rt1Yc6=="]),
        model,
    )
    assert list(map(tuple, scanned_df.first().secrets)) == [("random", 31, 51)]


def test_redaction_merges_overlapping_spans(spark, model):
    texts = [f'😀 token = "{"3fa9c1" * 6}" and AKIA{"Q7" * 8}.', "nothing here", None]
    redacted_df = redact_secrets(scan_secrets(documents(spark, texts), model), "*")
    assert collect_column(redacted_df, "text", "doc_id") == [
        '😀 *" and *.',
        "nothing here",
        None,
    ]


def test_scan_plan_has_no_shuffle_explode_or_python_udf(spark, model):
    plan = (
        scan_secrets(spark.range(9).selectExpr("string(id) AS text"), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        node in plan.toString() for node in ("Exchange", "Generate", "Python", "Arrow")
    )
