"""Tests for fitted stages on small DataFrames with nulls, ties and values unseen during fitting."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldspar.operators import binning, categories, projections
from foldspar.operators.registry import FeatureRegistry, Step
from foldspar.sources.saved import load, save
from tests.support import collect_column, to_pandas

TRAIN_LETTERS = ["b", "a", "b", "c", None, "a"]
TEST_LETTERS = ["a", "c", "new", None]
NUMBERS = [1, 1, 4, 4, 10, None]


def test_quantile_bins_merge_duplicate_edges(make):
    fitted = binning.QuantileBins(["v", "flat"], 4).fit(
        make("v double, flat double", NUMBERS, [7] * 6)
    )
    binned_df = fitted.transform(
        make("v double, flat double", [0, 4, 99, None], [7] * 4)
    )
    assert list(map(tuple, collect_column(binned_df, "v"))) == [
        (0, 2.5),
        (0, 2.5),
        (1, 7),
        (None, None),
    ]
    assert set(map(tuple, collect_column(binned_df, "flat"))) == {(0, 7)}


def test_kmeans_converges_when_distinct_values_exceed_histogram_size(make, monkeypatch):
    monkeypatch.setattr(binning, "_HISTOGRAM_CELLS", 40)
    df = make(
        "v double",
        [*np.random.default_rng(4).lognormal(size=1500), *[3.0] * 700, 500.0],
    )
    bins = to_pandas(binning.KMeansBins("v", 8).fit(df).transform(df)).groupby("bin")
    assert (
        bins.ngroups == 8 and (bins.v.mean() - bins.center.first()).abs().max() <= 0.01
    )


def test_derived_columns_use_original_values_and_parameters(make):
    df = make("a int, b int", [1], [2])
    swap = projections.Derive({"a": "b * k", "b": "a"}, {"k": 10}, keep_input=False)
    assert swap.fit(df).transform(df).first().asDict() == {"a": 20, "b": 1}
    raw_df = df.toDF("id", " a b", "c\td\t")
    assert projections.CleanNames().fit(raw_df).transform(raw_df).columns == [
        "id",
        "a_b",
        "c_d",
    ]


def test_load_rejects_unknown_class(workspace):
    # Simulate a tampered file.
    workspace.write_facts(
        "fit", value={"class": "subprocess:Popen", "fields": {"args": "true"}}
    )
    with pytest.raises(ValueError, match="not a known"):
        load(workspace, "fit")


def test_map_distinct_applies_python_function(make):
    actual = categories.map_distinct(
        make("v string", TRAIN_LETTERS), "v", "v", lambda letter: letter * 2, "string"
    )
    assert collect_column(actual, "v") == ["bb", "aa", "bb", "cc", None, "aa"]


def test_prefix_groups_count_empty_tokens(make):
    df = make("v string", ["A B 1", "A B 2", "A C", "A  x", "Z Y", "Z Y", "A", None])
    grouped_df = categories.PrefixGroups("v", "group").fit(df).transform(df)
    assert collect_column(grouped_df, "group") == [
        "A B",
        "A B",
        "A",
        "A",
        "Z Y",
        "Z Y",
        "A",
        None,
    ]


def test_registry_runs_resolvable_steps_regardless_of_order(make, workspace):
    steps = [
        Step("c", "b + 1", ["b"]),
        Step("b", "a * 2", ["a"]),
        Step("x", "y", ["y"]),
        Step("y", "x", ["x"]),
    ]
    registry = FeatureRegistry(steps)
    registry.reorder(["b"])
    registry.save(workspace)
    loaded = FeatureRegistry.load_or_create(workspace)
    df = make("a int", [3])
    assert list(loaded.run(df).first().asDict().items()) == [
        ("id", 0),
        ("a", 3),
        ("b", 6),
        ("c", 7),
    ]
    assert loaded.unresolved(df.columns) == ["x", "y"]
    with pytest.raises(ValueError, match="would replace"):
        loaded.run(df.withColumnRenamed("id", "b"))
