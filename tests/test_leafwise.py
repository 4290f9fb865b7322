from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from foldspar.models.inputs import Inputs
from foldspar.models.leafwise import growth, learner
from foldspar.models.leafwise.growth import TreeGrower
from foldspar.models.leafwise.histograms import Grid, Histogram
from foldspar.models.leafwise.learner import LeafwiseTrees
from foldspar.models.tree_imputation import TreeImpute
from foldspar.models.validation import Model
from foldspar.sources.saved import load, save
from tests.support import assert_same_values, collect_column, settings, to_pandas

INPUTS = Inputs(["x", "z"], ["g"])
NODE_KEYS = ["split", "round_no", "node"]


@pytest.fixture(scope="module")
def data() -> pd.DataFrame:
    rng, n = np.random.default_rng(8), 240
    x = rng.normal(size=n)
    z = rng.integers(0, 12, n) / 2
    g = rng.choice([*"abcde", None], n)
    y = (
        np.sin(2 * x)
        + (z > 3) * np.isin(g, ["b", "e", None]) * 2
        + rng.normal(0, 0.3, n)
    )
    is_missing = rng.random(n) < 0.15
    return pd.DataFrame(
        {
            "id": range(n),
            "x": np.where(is_missing, np.nan, x),
            "z": z,
            "g": g,
            "y": y - is_missing,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, data):
    return (
        spark.createDataFrame(data)
        .coalesce(2)
        .selectExpr("*", "int(id % 3) AS fold")
        .cache()
    )


def fit_exhaustive_tree(
    pdf: pd.DataFrame, residuals: np.ndarray, num_leaves: int
) -> tuple[list[tuple], np.ndarray]:
    """Search all thresholds and category subsets, returning each split's (row count, gain) and the fitted values."""
    categories = pdf.g.fillna("null")
    candidates = [
        categories.isin(subset)
        for size in range(1, 6)
        for subset in combinations(categories.unique(), size)
    ]
    candidates += [
        (pdf[c] <= threshold) | pdf[c].isna() & null_left
        for c in "xz"
        for threshold in pdf[c]
        for null_left in (False, True)
    ]
    candidates = np.array(candidates)

    def score(mask: np.ndarray) -> np.ndarray:
        return (mask @ residuals) ** 2 / np.maximum(mask.sum(axis=-1), 1)

    leaf_masks, splits = {0: np.ones(len(pdf), bool)}, []
    for k in range(1, num_leaves):
        gains = {
            node: score(candidates & mask) + score(~candidates & mask) - score(mask)
            for node, mask in leaf_masks.items()
        }
        node = max(gains, key=lambda node_id: gains[node_id].max())
        mask, goes_left = leaf_masks.pop(node), candidates[gains[node].argmax()]
        leaf_masks |= {2 * k - 1: mask & goes_left, 2 * k: mask & ~goes_left}
        splits.append((mask.sum(), gains[node].max()))
    return splits, sum(mask * residuals[mask].mean() for mask in leaf_masks.values())


def predict_row(nodes: pd.DataFrame, row: pd.Series) -> float:
    """Return an exported tree's contribution to the prediction for a row."""
    node = nodes.loc[0]
    while node.feature:
        value = row[node.feature]
        if pd.isna(value):
            goes_left = node.null_left
        else:
            goes_left = (
                value <= node.threshold
                if node.left_values is None
                else value in node.left_values
            )
        node = nodes.loc[node.left_child + (not goes_left)]
    return node["values"][0]


@pytest.mark.parametrize(
    ("joint_cells", "tasks"), [(0, 3), (1 << 17, 1)], ids=["in passes", "in one pass"]
)
def test_trees_match_exhaustive_search(
    rows, data, as_if_large, monkeypatch, joint_cells, tasks
):
    monkeypatch.setattr(growth, "MAX_JOINT_CELLS", joint_cells)
    unregularized_grower = TreeGrower(
        leaves=7, min_leaf_rows=1, penalty=0.0, category_smoothing=0.0
    )
    trees = LeafwiseTrees(
        inputs=INPUTS,
        label="y",
        growth=unregularized_grower,
        max_rounds=3,
        learning_rate=0.5,
    )
    fitted = trees.fit(rows.repartition(tasks))
    expected = np.full(len(data), data.y.mean())
    nodes = to_pandas(trees.export(fitted.state), *NODE_KEYS).loc[0]
    for round_no in (1, 2, 3):
        splits, means = fit_exhaustive_tree(data, data.y.to_numpy() - expected, 7)
        split_nodes = (
            nodes.loc[round_no].dropna(subset="feature").sort_values("left_child")
        )
        assert split_nodes.left_child.tolist() == [1, 3, 5, 7, 9, 11]
        assert split_nodes[["n", "gain"]].to_numpy() == approx(np.array(splits))
        assert [
            predict_row(nodes.loc[round_no], row) for _, row in data.iterrows()
        ] == approx(means / 2)
        expected += means / 2
    assert_same_values(fitted.transform(rows), prediction=expected)


def test_subsampled_trees_are_independent_of_partitioning_and_score_caching(
    spark, rows, monkeypatch
):
    trees = LeafwiseTrees(
        inputs=INPUTS,
        label="y",
        growth=TreeGrower(4),
        max_rounds=6,
        row_share=0.5,
        column_share=0.6,
    )
    first = to_pandas(trees.fit(rows.coalesce(1)).state["nodes"], *NODE_KEYS)
    monkeypatch.setattr(growth, "MAX_JOINT_CELLS", 0)
    monkeypatch.setattr(learner, "_REPLAYS_PER_REFRESH", 8)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        second = to_pandas(
            trees.fit(rows.repartition(5, "z")).state["nodes"], *NODE_KEYS
        )
    pd.testing.assert_frame_equal(first, second, check_exact=True)
    sample_sizes = first.xs(0, level="node").n
    assert sample_sizes.between(95, 145).all() and sample_sizes.nunique() > 1
    assert (
        first.groupby("round_no").feature.nunique().max() == 2
        and first.feature.nunique() == 3
    )


def test_single_split_recovers_signal_categories_and_routes_unseen_ones_right(make):
    rng = np.random.default_rng(1)
    values = [f"v{i % 200}" for i in range(3000)]
    signal_values = sorted(rng.choice(values[:200], 20, replace=False))
    df = make(
        "g string, y double",
        values,
        np.isin(values, signal_values) * 3 + rng.normal(0, 0.5, 3000),
    )
    trees = LeafwiseTrees(
        inputs=Inputs(categorical=["g"]),
        label="y",
        growth=TreeGrower(2),
        max_rounds=1,
        learning_rate=1,
    )
    fitted = trees.fit(df)
    assert (
        trees.export(fitted.state).where("node = 0").first().left_values
        == signal_values
    )
    predictions = collect_column(
        fitted.transform(make("g string", [signal_values[0], "new", None])),
        "prediction",
    )
    assert predictions == approx([3, 0, 0], abs=0.1)


def test_tree_growth_uses_one_pass_per_level_and_aggregates_only_smaller_children(
    monkeypatch,
):
    monkeypatch.setattr(growth, "MAX_JOINT_CELLS", 0)
    bins = np.arange(1, 1025)[None]
    terms = np.array([bins[0] - 500.0, np.ones(1024)])
    generator = TreeGrower(32, None, 1).grow({0: 1026}, 1)
    row_counts = []
    with pytest.raises(StopIteration) as exc_info:
        request = next(generator)
        while True:
            histograms = request.answer(bins, terms, np.arange(1024))
            row_counts.append(sum(histogram.sums[-1].sum() for histogram in histograms))
            request = generator.send(histograms)
    tree = exc_info.value.value
    assert (
        len(tree.forks) > 2 * len(row_counts)
        and len(row_counts) <= max(node.depth for node in tree.nodes) + 1
    )
    assert row_counts[0] == 1024 and max(row_counts[1:]) <= 512


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 3, 10**9]), st.floats(-1e9, 1e9)), min_size=1
    ),
    st.integers(0, 20),
)
def test_histogram_addition_and_subtraction_are_exact(entries, offset):
    cells, values = map(np.array, zip(*entries, strict=True))
    terms = np.array(
        [Grid.for_sums(1e9, len(values)).snap(values), np.ones(len(values))]
    )
    total, head, tail = (
        Histogram.of(cells[s], terms[:, s])
        for s in (slice(None), slice(offset), slice(offset, None))
    )
    for actual, expected in ((tail + head, total), (total - head, tail)):
        assert np.array_equal(actual.cells, expected.cells) and np.array_equal(
            actual.sums, expected.sums
        )


def test_saved_cross_validated_classifier_is_truncated_to_best_round(
    spark, rows, workspace
):
    label = "int(y > 0) + int(y > 1.2)"
    trees = LeafwiseTrees(
        inputs=INPUTS,
        label=label,
        classes=3,
        growth=TreeGrower(8, min_leaf_rows=3),
        learning_rate=0.9,
    )
    trees = replace(trees, stop_on="id % 5 = 0", patience=2)
    events = []
    predictor, prepared_df = Model(trees).fit_splits(
        rows, range(3), callback=events.append
    )
    save(workspace, "predictor", predictor)
    predictor = load(workspace, "predictor")
    history = to_pandas(trees.history(spark, predictor.learned))
    nodes = to_pandas(predictor.learned["nodes"])
    for split, group in history.groupby("split"):
        best_round = group.round_no[group.stop_loss.idxmin()]
        assert (
            group.rounds.max()
            == best_round
            == group.round_no.max() - 2
            == nodes.round_no[nodes.split == split].max()
        )
        assert [event.event for event in events if event.split == split] == [
            "start",
            *["round"] * len(group),
            "end",
        ]
    assert set(nodes.n[nodes.node == 0]) == {128}
    scored = to_pandas(
        predictor.predict_out_of_fold(prepared_df).selectExpr(
            "prediction", f"{label} AS label"
        )
    )
    assert (np.stack(scored.prediction).argmax(axis=1) == scored.label).mean() > 0.7
    assert to_pandas(predictor.importances(spark)).groupby(
        "split"
    ).importance.sum().tolist() == approx([1] * 3)


def test_predicts_constant_for_constant_label_and_null_for_empty_training_set(rows):
    trees = LeafwiseTrees(inputs=INPUTS, label="0.1D", max_rounds=2)
    assert set(collect_column(trees.fit(rows).transform(rows), "prediction")) == {0.1}
    assert set(
        collect_column(trees.fit(rows.limit(0)).transform(rows), "prediction")
    ) == {None}


def test_tree_imputation_recovers_nonlinear_relationships(make):
    x = np.random.default_rng(2).uniform(-3, 3, 900)
    wave = np.cos(2 * x)
    zone = np.where(np.abs(x) < 1.5, "inner", "outer")
    ids = np.arange(900)
    df = make(
        "x double, wave double, zone string",
        x,
        np.where(ids % 4, wave, None),
        np.where(ids % 5, zone, None),
    )
    trees = LeafwiseTrees(
        inputs=Inputs(),
        label="",
        growth=TreeGrower(16, None, 5),
        max_rounds=4,
        learning_rate=0.7,
    )
    fitted = TreeImpute(["x", "wave"], ["zone"], [], trees, {"wave": "id % 7 = 0"}).fit(
        df
    )
    actual = to_pandas(fitted.transform(df), "id")
    assert (
        actual.wave_imputed.tolist() == (ids % 4 == 0).tolist()
        and (actual.wave == wave)[ids % 4 > 0].all()
    )
    assert (actual.wave - wave)[actual.wave_imputed].std() < 0.2 * wave.std()
    assert (actual.zone == zone)[actual.zone_imputed].mean() > 0.97
    assert (
        to_pandas(fitted.state["errors"], "column_name", "round_no")
        .error["wave"]
        .between(0.001, 0.15)
        .all()
    )
