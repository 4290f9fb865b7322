"""Tests for PII replacement. All names, addresses and numbers are fictional."""

import ipaddress
import re

import pytest

from foldspar.llm.collisions import RANDOM_DRAWS, assign_surrogates
from foldspar.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
    script_of,
)
from foldspar.llm.names import default_model
from foldspar.llm.pii import derive_corpus_secret, replace_personal_data
from foldspar.llm.surrogates import generate_surrogate, entity_digest
from foldspar.operators.materialize import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_column

SECRET = b"made up for the test"

EXAMPLES = {
    "Jo.Doe7@mail.example.org": (
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org",
    ),
    "иван@пример.рф": ("email", r"[а-я]{4}@[а-я]{6}\.рф"),
    "+1 (212) 555-0147": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "+49 30 5550123": ("phone", r"\+49 \d\d \d{7}"),
    "192.0.2.44": ("ipv4", r"\d{3}\.\d\.\d\.\d\d"),
    "2001:db8::8a2e:370": ("ipv6", r"\w{4}:\w{3}::\w{4}:\w{3}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "078-05-1120": ("ssn", r"\d{3}-\d\d-\d{4}"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    "221 Old Quill Street": (
        "address",
        r"[1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{4} Street",
    ),
    "8, rue de la Plume": ("address", r"[1-9], rue de la [A-Z][a-z]{4}"),
    "Federstraße 12": ("address", r"[A-Z][a-z]{4}straße [1-9]\d"),
    "Calle del Tintero, 5": ("address", r"Calle del [A-Z][a-z]{6}, [1-9]"),
    "ул. Перьевая 40": ("address", r"ул\. [А-Я][а-я]{7} [1-9]\d"),
}


def run_pii_replacement(spark, texts, secret=SECRET) -> list[str]:
    return collect_column(
        replace_personal_data(documents(spark, texts), secret), "text", "doc_id"
    )


def test_surrogates_preserve_entity_type_and_format_with_correct_spans(spark):
    texts = [f"😀 Mary Quill wrote {value}, twice." for value in EXAMPLES]
    rows = (
        replace_personal_data(documents(spark, texts), SECRET)
        .orderBy("doc_id")
        .collect()
    )
    surrogates = {}
    for row, (value, (kind, pattern)) in zip(rows, EXAMPLES.items(), strict=True):
        assert [entity.kind for entity in row.entities] == ["name", "name", kind]
        surrogates[kind] = row.text[row.entities[2].start : row.entities[2].end]
        assert (
            re.fullmatch(pattern, surrogates[kind])
            and value not in row.text
            and row.text.endswith(", twice.")
        )
    assert luhn_remainder(surrogates["card"].replace(" ", "")) == 0
    assert iban_remainder(surrogates["iban"].replace(" ", "")) == 1
    assert ipaddress.ip_address(surrogates["ipv4"]) and ipaddress.ip_address(
        surrogates["ipv6"]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Okafor met Mr. Okafor and OKAFOR left",
        "so John Okafor said",
        "Ольга Петрова и Иван Сидоров",
    ]
    first, second, third = (text.split() for text in run_pii_replacement(spark, texts))
    assert (
        first[1] == first[4] == first[6].capitalize() == second[2] != "Okafor"
        and first[6].isupper()
    )
    genders = [
        GIVEN_NAMES[name.lower()] for name in (first[0], second[1], third[0], third[3])
    ]
    assert genders == ["female", "male", "female", "male"]
    assert {script_of(letter) for letter in "".join(third)} == {"cyrillic"}
    assert third[1].endswith("ова") and third[4].endswith("ов")


def test_phone_surrogate_is_consistent_across_formats_and_depends_on_secret(spark):
    texts = ["(212) 555-0147", "212.555.0147", "+12125550147"]
    assert (
        len(
            {
                re.sub(r"\D", "", text)[-10:]
                for text in run_pii_replacement(spark, texts)
            }
        )
        == 1
    )
    assert run_pii_replacement(spark, texts[:1]) != run_pii_replacement(
        spark, texts[:1], b"another"
    )


def test_address_surrogate_ignores_abbreviation_and_depends_on_house_number(spark):
    full, abbreviated, next_door = run_pii_replacement(
        spark, ["12 John Quill Street", "12 John Quill St.", "14 John Quill Street"]
    )
    assert (
        full.removesuffix("Street")
        == abbreviated.removesuffix("St.")
        != next_door.removesuffix("Street")
    )
    assert "Quill" not in full + next_door


@pytest.mark.parametrize(
    "text",
    ["on Quill Street", "12 Great Stories", "3.5 Quill Road", "die Straße 12", "2 rue"],
)
def test_address_detection_requires_street_name_and_house_number(text):
    assert find_mentions(text, default_model()) == []


def test_surrogates_in_dense_domains_are_unique_consistent_and_avoid_real_values_unless_exhausted(
    spark, as_if_large
):
    ip_addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 5)
        for b in range(10)
        for c in range(10)
        for d in range(10)
    ]
    emails = [f"{a}@{b}.org" for a in range(10) for b in range(10)]
    full_names = [f"{name.capitalize()} Quill" for name in GIVEN_NAMES]
    values = [*ip_addresses, *emails, *full_names, "_@_.org"]
    surrogates = run_pii_replacement(spark, values * 2)
    assert surrogates[: len(values)] == surrogates[len(values) :]
    assert len(set(surrogates)) == len(values) and set(surrogates) & set(values) == set(
        emails
    )
    assert all(surrogate != original for surrogate, original in zip(surrogates, values))
    assert [re.sub(r"\d", "9", surrogate) for surrogate in surrogates[:4100]] == [
        "9.9.9.9"
    ] * 4000 + ["9@9.org"] * 100
    assert re.fullmatch(r"_@_\d\.org", surrogates[-1])


def test_collision_resolution_matches_sequential_reference(spark):
    entities = sorted(
        ("phone", "digit digit digit", entity_digest(SECRET, "phone", f"{n:03}"))
        for n in range(250)
    )
    used_digests = {digest for _, _, digest in entities}
    expected = {}
    for attempt in range(RANDOM_DRAWS):
        for entity in entities:
            candidate_digest = entity_digest(
                SECRET, "phone", candidate := generate_surrogate(*entity, attempt)
            )
            if entity not in expected and candidate_digest not in used_digests:
                expected[entity] = candidate
                used_digests.add(candidate_digest)
    assignments = assign_surrogates(
        create_small_dataframe(
            spark, entities, "kind string, shape string, entity binary"
        ),
        SECRET,
    )
    actual = {row[:3]: row.surrogate for row in assignments.collect()}
    assert expected.items() < actual.items() and len(set(actual.values())) == 250
    assert all(250 <= int(value) < 1000 for value in actual.values())


def test_replaces_initials_unlisted_names_and_non_latin_pii_preserving_script(spark):
    texts = [
        "Mary J. Quillon and Peter van Dolk",
        "Sarah Tessica Marker met Prina Sharda",
    ]
    texts += ["Dr. Արամ Գրչյան", "कलम@किताब.org"]
    first, second, armenian, devanagari = run_pii_replacement(spark, texts)
    assert re.fullmatch(
        r"[A-Z]\w+ [A-IK-Z]\. [A-Z]\w+ and [A-Z]\w+ van [A-Z]\w+", first
    )
    assert set(f"{first} {second} {armenian}".split()) & set(
        " ".join(texts).split()
    ) == {"and", "van", "met", "Dr."}
    assert (
        set(map(script_of, "".join(armenian.split()[1:]))) == {"armenian"}
        and armenian.istitle()
    )
    assert devanagari != texts[3] and list(map(script_of, devanagari)) == list(
        map(script_of, texts[3])
    )
    assert list(map(str.isalpha, devanagari)) == list(map(str.isalpha, texts[3]))


@pytest.mark.parametrize(
    "text",
    [
        "version 2.0.1.4.7 of 2024-05-17",
        "500-1000 at 12:30:45",
        "Maria went home",
        "1.2.3.456",
        "a@b",
        "Dr. who",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text, default_model()) == []


def test_preserves_non_pii_text_and_other_columns_in_edge_case_and_long_rows(spark):
    long_text = prose(0, 100_000) + " " + "a" * 200_000
    texts = [*EDGE_CASE_TEXTS, long_text + " @ jo@example.org"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None], ids=[None] * len(texts))
    )
    rows = replace_personal_data(docs, derive_corpus_secret(docs)).collect()
    assert [(row.text, row.entities) for row in rows[:-1]] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert rows[-1].text.startswith(long_text) and "example" not in rows[-1].text
    assert {row.text_hash for row in rows} == {"mine"}
