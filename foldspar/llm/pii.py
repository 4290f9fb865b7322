"""Replace personal data (PII) with keyed surrogates of the same kind, gender, script and format.

Across the corpus, each entity always gets the same surrogate and different entities get different ones; see
:mod:`foldspar.llm.collisions`. Texts are scanned once. Mentions are stored as spans and keyed digests, never as
raw values, and only texts with at least one span are rewritten.
"""

import hashlib
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.collisions import ENTITY_KEYS, assign_surrogates
from foldspar.llm.entities import GIVEN_NAMES, find_mentions
from foldspar.llm.names import NameModel, default_model
from foldspar.llm.rows import map_rows, map_values, sparse_lookup
from foldspar.llm.surrogates import entity_digest, match_formatting
from foldspar.llm.text import column, text_or_empty
from foldspar.operators.joins import lookup, unique_column_name
from foldspar.operators.materialize import pin, release

_SPAN_FIELDS = ["start", "end", "left", "right"]
_REWRITTEN_SCHEMA = (
    "struct<text: string, entities: array<struct<kind: string, start: int, end: int>>>"
)


def derive_corpus_secret(docs: DataFrame, text: str = "text") -> bytes:
    """Derive a secret key that can only be computed from all the original texts. It changes if any text changes."""
    digests = docs.select(F.sha2(text_or_empty(text), 256).alias("digest"))
    sum_exprs = [
        f"sum(CAST(conv(substr(digest, {start}, 16), 16, 10) AS decimal(38, 0)))"
        for start in (1, 17, 33, 49)
    ]
    return hashlib.sha256(
        " ".join(map(str, digests.selectExpr(*sum_exprs).first())).encode()
    ).digest()


def replace_personal_data(
    docs: DataFrame,
    secret: bytes,
    given_names: Mapping[str, str] = GIVEN_NAMES,
    text: str = "text",
    model: NameModel | None = None,
) -> DataFrame:
    """Pseudonymize the texts and add ``entities``: the kind, start and end of each surrogate in the new text.

    Replaces names; street, email and IP addresses; and phone, card, account and social security numbers.
    Names are detected using titles, the ``model``, and ``given_names``, which maps lowercase names to female or male.
    A number gets the same surrogate regardless of spacing. Given names, initials and family names are replaced
    separately, so "Ms. Okafor" still refers to "Maria Okafor".

    Texts without personal data, including null and empty ones, are unchanged and have no entities. Duplicate rows
    are rewritten identically. The result depends only on the secret and the set of texts.
    """
    model = model or default_model()

    def extract_mentions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for fingerprint, body in rows:
            for start, end, inner_span, kind, value, shape in find_mentions(
                body, model, given_names
            ):
                yield fingerprint, start, end, *inner_span, kind, shape, entity_digest(
                    secret, kind, value
                )

    def replace_spans(body: str | None, spans: list[dict] | None) -> dict:
        parts, entities, cursor, shift = [], [], 0, 0
        for start, end, left, right, kind, surrogate in map(dict.values, spans or []):
            parts += [
                body[cursor:left],
                match_formatting(body[left:right], kind, surrogate),
            ]
            length_delta = len(parts[-1]) - (right - left)
            entities.append(
                {
                    "kind": kind,
                    "start": start + shift,
                    "end": end + shift + length_delta,
                }
            )
            cursor, shift = right, shift + length_delta
        return {"text": body and "".join([*parts, body[cursor:]]), "entities": entities}

    key_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("_fingerprint", "_spans", "_result")
    )
    fingerprint = F.struct(
        F.xxhash64(text_or_empty(text)).alias("a"),
        F.xxhash64(F.lit(1), text_or_empty(text)).alias("b"),
    )
    keyed_docs = docs.withColumn(key_col, fingerprint)
    body = column(text).cast("string")
    schema_fields = [
        f"{key_col} struct<a: bigint, b: bigint>",
        *(f"{name} int" for name in _SPAN_FIELDS),
        "kind string, shape string",
    ]
    mentions = pin(
        map_rows(
            keyed_docs.select(key_col, text_or_empty(text)),
            extract_mentions,
            ", ".join([*schema_fields, "entity binary"]),
        )
    )

    surrogates = assign_surrogates(mentions, secret)
    sorted_spans = F.sort_array(
        F.collect_set(F.struct(*_SPAN_FIELDS, "kind", "surrogate"))
    ).alias(spans_col)
    spans_by_text = pin(
        lookup(mentions, surrogates, ENTITY_KEYS).groupBy(key_col).agg(sorted_spans)
    )
    release(mentions, surrogates)

    rewrite_expr = map_values(replace_spans, _REWRITTEN_SCHEMA)(
        F.when(F.isnotnull(spans_col), body), spans_col
    )
    rewritten = sparse_lookup(keyed_docs, spans_by_text, [key_col]).withColumn(
        result_col, rewrite_expr
    )
    output_columns = {
        text: F.coalesce(F.col(result_col)["text"], body),
        "entities": F.col(result_col)["entities"],
    }
    return rewritten.withColumns(output_columns).drop(key_col, spans_col, result_col)
