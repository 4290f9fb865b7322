from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from foldspar.operators import matrices
from foldspar.operators.joins import (
    join_and_coalesce,
    hot_key_hashes,
    lookup,
    lookup_with_key_counts,
    merge_columns,
    with_group_stats,
)
from foldspar.operators.materialize import (
    collect_bounded,
    fits_broadcast,
    is_file_scan,
    pin,
    release,
    temporary_pins,
)
from foldspar.operators.moments import moments
from foldspar.sources.folders import Folder, get_checkpoint_folder
from foldspar.sources.tables import union_sources
from tests.support import LARGE_DATA_SETTINGS, collect_column, settings


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
@pytest.mark.parametrize(
    ("how", "kept"),
    [
        ("left", {None, 0, 1, 2}),
        ("inner", {None, 0, 1}),
        ("left_semi", {None, 0, 1}),
        ("left_anti", {2}),
    ],
)
def test_lookup_is_null_safe_and_does_not_duplicate_rows(
    spark, make, changes, how, kept
):
    df = spark.range(0, 8000, 1, 8).selectExpr("id", "nullif(id % 4, 3) AS k")
    lookup_df = make("k int, label string", [None, 0, 1], ["none", "zero", "one"]).drop(
        "id"
    )
    with settings(spark, changes):
        actual = lookup(df, lookup_df, ["k"], how).collect()
    assert len(actual) == len({row.id for row in actual}) == 2000 * len(kept)
    assert {row.k for row in actual} == kept
    if how == "left":
        assert {(row.k, row.label) for row in actual} == {
            (None, "none"),
            (0, "zero"),
            (1, "one"),
            (2, None),
        }


def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 48_000, 1, 16).selectExpr("if(id % 2 = 0, 7, id) AS k")
    joined_df = lookup(df, spark.range(48_000).selectExpr("id AS k", "id AS v"), ["k"])
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("v")).collect()
    )
    assert sum(row[1] for row in partition_sizes) == 48_000
    assert max(row[1] for row in partition_sizes) < 16_000


@pytest.mark.parametrize(("skewed", "passes"), [(True, 2), (False, 1)])
def test_lookup_scans_input_once_unless_skew_handling_is_enabled(
    spark, as_if_large, skewed, passes
):
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(0, 500, 1, 2).mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), "id bigint"
    )
    joined_df = lookup(
        df, spark.range(0, 500, 2).selectExpr("id", "-id AS v"), ["id"], skewed=skewed
    )
    assert dict(joined_df.collect()) == {
        key: None if key % 2 else -key for key in range(500)
    }
    assert rows_read.value == 500 * passes


def test_lookup_with_key_counts_splits_hot_key_without_extra_scan(spark, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(0, 48_000, 1, 8).selectExpr("if(id % 2 = 0, 7, id) k")
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), "k bigint"
    )
    joined_df = lookup_with_key_counts(
        instrumented_df,
        df.groupBy("k").agg(F.count("*").alias("n"), F.max("k").alias("v")),
        ["k"],
        "n",
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(k = v)"))
        .collect()
    ]
    assert (
        sum(partition_sizes) == rows_read.value == 48_000
        and max(partition_sizes) < 16_000
        and joined_df.columns == ["k", "v"]
    )


def test_table_over_threshold_is_not_broadcast(spark):
    df = pin(spark.range(50_000).selectExpr("xxhash64(id) AS k"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(df)
    assert fits_broadcast(df)


@pytest.mark.parametrize("value", ["{}", "array({})", "named_struct('a', map(1, {}))"])
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, value):
    lookup_df = pin(
        spark.range(33_000).selectExpr(
            "id AS k", value.format("repeat('long title', 1000)") + " AS v"
        )
    )
    assert not fits_broadcast(lookup_df)
    joined_df = lookup(spark.range(10).selectExpr("id AS k"), lookup_df, ["k"])
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_only_high_frequency_keys_are_detected_as_hot(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id % 100 AS even", "if(id % 3 = 0, -1, id) AS skewed"
    )
    expected_hash = spark.sql("SELECT xxhash64(-1L)").first()[0]
    assert hot_key_hashes(df, [["even"], ["skewed"], ["even", "skewed"]]) == [
        [],
        [expected_hash],
        [],
    ]


def test_lookup_preserves_columns_that_collide_with_internal_names(spark, as_if_large):
    df = spark.range(4000).selectExpr(
        "id % 2 AS k", "'a' AS _salt", "'b' AS _key_0", "'c' AS _KEY_salt"
    )
    joined_df = lookup(df, spark.range(2).selectExpr("id AS k", "id + 5 AS v"), ["k"])
    assert sorted(map(tuple, joined_df.distinct().collect())) == [
        (0, "a", "b", "c", 5),
        (1, "a", "b", "c", 6),
    ]


def test_release_deletes_only_pinned_tables(spark, workspace):
    pinned_df = pin(spark.range(3))
    stored_df = workspace.write("kept", spark.range(3))
    files = [Folder(spark, df.inputFiles()[0]) for df in (pinned_df, stored_df)]
    release(pinned_df, stored_df, None)
    assert [file.exists() for file in files] == [False, True]


def test_group_stats_with_and_without_keys(make):
    df = make("k string, v int", ["a", None, "a", None], [1, 2, 3, 10])
    assert collect_column(
        with_group_stats(df, ["k"], {"total": F.sum("v")}), "total"
    ) == [4, 12, 4, 12]
    assert (
        collect_column(with_group_stats(df, [], {"total": F.sum("v")}), "total")
        == [16] * 4
    )


def test_merge_join_and_union_tables_with_different_schemas(make):
    old_df = make("a int, b int", [1, 2], [3, 4])
    new_df = make("b int, c int", [30], [50])
    assert [
        row.asDict()
        for row in merge_columns(new_df, old_df, ["id"]).orderBy("id").collect()
    ] == [
        {"id": 0, "a": 1, "b": 30, "c": 50},
        {"id": 1, "a": 2, "b": None, "c": None},
    ]
    assert collect_column(
        join_and_coalesce([new_df.drop("b"), old_df], ["id"]), "c"
    ) == [50, None]
    union_df = union_sources({"old": old_df, "new": new_df})
    assert {(row.src, row.c) for row in union_df.collect()} == {
        ("old", None),
        ("new", 50),
    }


def test_join_coalesces_overlapping_columns(make):
    dfs = [
        make("a int", [None, 2]),
        make("a int, b int", [10, 20, 30], [1, 1, 1]),
        make("c int", [7]),
    ]
    assert sorted(map(tuple, join_and_coalesce(dfs).collect())) == [
        (0, 10, 1, 7),
        (1, 2, 1, None),
        (2, 30, 1, None),
    ]


def test_temporary_pins_are_released_on_exit(spark):
    outer_df = pin(spark.range(3))
    with temporary_pins():
        file = Folder(spark, pin(outer_df.distinct()).inputFiles()[0])
    assert not file.exists() and outer_df.count() == 3


def test_pin_writes_to_checkpoint_folder(spark):
    pinned_df = pin(spark.range(3).groupBy().count())
    assert is_file_scan(pinned_df) and not is_file_scan(pinned_df.distinct())
    assert (
        get_checkpoint_folder(spark).path.removeprefix("file:")
        in pinned_df.inputFiles()[0]
    )


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 classes"):
        collect_bounded(spark.range(6), "classes", 5)


def test_partition_summaries_are_merged_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FAN_IN", 3)
    summary = moments(spark.range(0, 1001, 1, 20), ["id"])
    assert (summary.n, summary.mean[0]) == (1001, pytest.approx(500))
