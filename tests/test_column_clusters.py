from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldspar.operators.column_clusters import (
    average_linkage,
    cluster_positions,
    rank_correlations,
)


@pytest.mark.parametrize("width", [1, 2, 9])
def test_average_linkage_merges_clusters_with_smallest_mean_distance(width):
    points = np.random.default_rng(width).normal(size=(width, 3))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    clusters = {i: [i] for i in range(width)}
    for merge in average_linkage(distances):
        means = {
            (a, b): distances[np.ix_(clusters[a], clusters[b])].mean()
            for a, b in combinations(clusters, 2)
        }
        assert (merge.left, merge.right) == min(
            means, key=means.get
        ) and merge.distance == approx(min(means.values()))
        clusters[merge.cluster] = sorted(
            clusters.pop(merge.left) + clusters.pop(merge.right)
        )
        assert merge.members == clusters[merge.cluster]
    assert len(clusters) == 1


def test_rank_correlations_match_pandas_with_skewed_values_and_incomplete_arrays(
    make, as_if_large
):
    values = np.random.default_rng(0).normal(size=(1500, 3)).cumsum(axis=1).round(1)
    values = np.c_[values, np.maximum(values[:, 0], 0.5), np.ones(1500)]
    df = make(
        "v array<double>", [*values.tolist(), None, [1.0], [1.0, None, 3.0, 4.0, 5.0]]
    )
    expected = pd.DataFrame(values).corr("spearman").fillna(0).to_numpy()
    assert rank_correlations(df, "id", "v", 5) == approx(expected)


def test_feature_and_its_monotonically_decreasing_transform_merge_first(make):
    a, b = np.random.default_rng(1).normal(size=(2, 200))
    first, last = cluster_positions(
        make("v array<double>", np.c_[a, b, np.exp(-a)].tolist()), "id", "v", 3
    ).collect()
    assert first.members == [0, 2] and first.distance == approx(0, abs=1e-12)
    assert (last.left_cluster, last.right_cluster) == (
        1,
        first.cluster,
    ) and last.distance > 0.8
