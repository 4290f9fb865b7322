"""Assign a unique, format-preserving surrogate to every entity in a corpus.

Candidates are first sampled at random. A candidate is rejected if it occurs in the corpus or is already assigned, and
collisions are resolved in favour of the smallest entity digest. Repeated failures indicate a nearly full format, whose
free values are then enumerated and allocated directly, so the cost does not grow as a format fills up.

Entities receive each other's real values, never their own, only when a format has no unused values left. A surrogate
is longer than its original only if those are exhausted too. Names are never swapped, and gain a syllable instead.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.rows import map_rows, repeat_rows
from foldspar.llm.surrogates import (
    generate_surrogate,
    entity_digest,
    surrogate_at_index,
)
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, release
from foldspar.operators.ordering import Ordering

ENTITY_KEYS = ["kind", "shape", "entity"]
RANDOM_DRAWS = 3

_FORMAT_KEYS = ["kind", "shape"]
_CANDIDATE_SCHEMA = (
    "kind string, shape string, entity binary, surrogate string, offer binary"
)


def assign_surrogates(mentions: DataFrame, secret: bytes) -> DataFrame:
    """Return a pinned DataFrame with the ``surrogate`` for each distinct kind, shape and entity digest."""
    entities = pin(
        mentions.select(ENTITY_KEYS).distinct().withColumn("growth", F.lit(0))
    )
    originals = entities.selectExpr("entity AS offer").distinct()
    pending = entities
    assignments = []
    for attempt in count():
        used = reduce(
            DataFrame.union,
            [batch.select("offer") for batch in assignments],
            originals.limit(0),
        )
        if attempt < RANDOM_DRAWS:
            candidates = _draw(pending, secret, attempt).join(
                originals.union(used), "offer", "left_anti"
            )
            to_assign = pending
        else:
            candidates, to_assign = _allocate_free_values(
                pending,
                entities,
                originals,
                used,
                secret,
                4 ** (attempt - RANDOM_DRAWS),
            )
        accepted = candidates.groupBy("offer").agg(
            F.min(F.struct(*ENTITY_KEYS, "surrogate")).alias("winner")
        )
        assignments.append(pin(accepted.select("offer", "winner.*")))
        previous_pending = pending
        pending = pin(to_assign.join(assignments[-1], ENTITY_KEYS, "left_anti"))
        release(previous_pending if attempt else None)
        if pending.isEmpty():
            surrogates = pin(reduce(DataFrame.union, assignments).drop("offer"))
            release(entities, pending, *assignments)
            return surrogates


def _draw(pending: DataFrame, secret: bytes, attempt: int) -> DataFrame:
    def generate_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for kind, shape, entity in rows:
            surrogate = generate_surrogate(kind, shape, entity, attempt)
            yield kind, shape, entity, surrogate, entity_digest(secret, kind, surrogate)

    return map_rows(pending.select(ENTITY_KEYS), generate_candidates, _CANDIDATE_SCHEMA)


def _enumerate_format_values(formats: DataFrame, secret: bytes) -> DataFrame:
    """List each format's first ``wanted`` values in secret-keyed order. ``whole`` flags fully enumerated formats."""

    def compute_value_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for kind, shape, growth, limit in rows:
            size = surrogate_at_index(kind, shape, 0, growth)[1]
            yield kind, shape, growth, size <= limit, min(size, limit)

    def generate_values(rows: Iterator[tuple]) -> Iterator[tuple]:
        for kind, shape, growth, is_complete, index in rows:
            size, start = surrogate_at_index(kind, shape, 0, growth)[1], int.from_bytes(
                entity_digest(secret, "", shape)
            )
            stride = next(
                step for step in count(start // 3) if math.gcd(step, size) == 1
            )
            surrogate = surrogate_at_index(kind, shape, start + index * stride, growth)[
                0
            ]
            yield kind, shape, is_complete, surrogate, entity_digest(
                secret, kind, surrogate
            )

    value_counts = map_rows(
        formats,
        compute_value_counts,
        "kind string, shape string, growth int, whole boolean, times bigint",
    )
    schema = "kind string, shape string, whole boolean, surrogate string, offer binary"
    return map_rows(
        repeat_rows(value_counts, "times", "place"), generate_values, schema
    ).distinct()


def _allocate_free_values(
    pending: DataFrame,
    entities: DataFrame,
    originals: DataFrame,
    used: DataFrame,
    secret: bytes,
    oversampling: int,
) -> tuple[DataFrame, DataFrame]:
    """Return (entity, free value) candidates, and ``pending`` with ``growth`` incremented for exhausted formats."""
    sole_entity = F.when(F.count("*") == 1, F.min("entity")).alias("alone")
    pending_formats = pin(
        pending.groupBy(*_FORMAT_KEYS, "growth").agg(
            F.count("*").alias("waiting"), sole_entity
        )
    )
    # Each entity excludes at most two values from its format: its original value and its surrogate.
    limits = entities.groupBy(_FORMAT_KEYS).agg(
        (2 * oversampling * (F.count("*") + 1)).alias("wanted")
    )
    pool = pin(
        _enumerate_format_values(
            pending_formats.join(limits, _FORMAT_KEYS).select(
                *_FORMAT_KEYS, "growth", "wanted"
            ),
            secret,
        )
    )
    unused = pool.join(used, "offer", "left_anti").join(
        originals.withColumn("is_real", F.lit(True)), "offer", "left"
    )
    is_usable = "is_real IS NULL OR whole AND kind != 'name' AND NOT offer <=> alone"
    available = Ordering(["is_real", "offer"], _FORMAT_KEYS).number(
        lookup(unused, pending_formats, _FORMAT_KEYS).filter(is_usable), "place"
    )

    # Both sides are ordered by digest. Rotate by one to avoid pairing entities with their own values.
    rotated = available.filter("place <= waiting").withColumn(
        "place", F.expr("place % waiting + 1")
    )
    candidates = (
        Ordering(["entity"], _FORMAT_KEYS)
        .number(pending, "place")
        .join(rotated, [*_FORMAT_KEYS, "place"])
    )
    exhausted = (
        pool.filter("whole")
        .select(*_FORMAT_KEYS, "whole")
        .subtract(available.select(*_FORMAT_KEYS, "whole"))
    )
    updated_pending = lookup(pending, exhausted, _FORMAT_KEYS).selectExpr(
        *ENTITY_KEYS, "growth + int(whole IS NOT NULL) AS growth"
    )
    return (
        candidates.filter("offer != entity").select(*ENTITY_KEYS, "surrogate", "offer"),
        updated_pending,
    )
