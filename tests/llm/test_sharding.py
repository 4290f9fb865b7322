from collections import Counter

import pytest

from foldspar.llm.sharding import ShardTable, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

NAMES = [f"s{number}" for number in range(20)]


def test_slots_are_distributed_evenly_or_by_weight_regardless_of_name_order():
    table = ShardTable.fill(NAMES, 2003)
    assert set(Counter(table.owners).values()) == {100, 101}
    assert table == ShardTable.fill(reversed(NAMES), 2003)
    assert Counter(ShardTable.fill({"a": 1, "b": 3}, 401).owners) == {
        "a": 100,
        "b": 301,
    }


def test_adding_a_shard_reassigns_near_minimal_fraction_of_slots():
    assert (
        1 / 21 - 0.001
        < ShardTable.fill(NAMES).moved_share(ShardTable.fill([*NAMES, "new"]))
        < 1 / 21 + 0.01
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(NAMES, 2001), (NAMES, 19), ([], 7), ({"a": 0}, 7), ([""], 7)]
)
def test_rejects_invalid_shard_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_shard_assignment_matches_table_without_shuffle_and_ignores_key_type(spark):
    table = ShardTable.fill(NAMES, 2003)
    sharded_df = table.place(spark.range(20_000), "id")
    rows = sharded_df.collect()
    assert all(row.shard == table.owners[row.slot] for row in rows)
    assert max(Counter(row.shard for row in rows).values()) < 1150
    assert (
        table.place(spark.range(20_000).selectExpr("CAST(id AS int)"), "id").collect()
        == rows
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_written_shards_preserve_edge_case_rows_and_match_manifest(spark, workspace):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, "a"], ids=[None, 1, 2, 3, 3, 4, 5] * 2
    )
    written = write_shards(
        with_conflicting_columns(docs_df), ShardTable.fill(["001", "b"], 7), workspace
    ).collect()
    assert Counter(row[:4] for row in written) == Counter(map(tuple, docs_df.collect()))
    assert len({(row.doc_id, row.shard) for row in written}) == 6 and {
        row["a.b"] for row in written
    } == {"mine"}
    manifest = {row.shard: row.n_rows for row in workspace.read("manifest").collect()}
    assert manifest == Counter(row.shard for row in written)
