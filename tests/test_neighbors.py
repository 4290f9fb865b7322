import numpy as np
import pytest

from foldspar.models import neighbors
from foldspar.models.neighbors import with_knn_mean
from tests.support import assert_same_values, to_pandas


@pytest.mark.parametrize("k", [1, 7])
def test_knn_mean_matches_brute_force_with_ties_duplicates_and_few_candidates(
    make, as_if_large, k
):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 9, (900, 3)) / 7
    values = rng.normal(size=900)
    points[::3] = points[0]
    spaces = np.r_[[0] * 897, [1] * 3]
    queries = np.vstack([points[:60], rng.normal(0.5, 1, (60, 3)), points[:2]])
    query_spaces = [0] * 120 + [1, 2]

    expected = []
    for space, point in zip(query_spaces, queries, strict=True):
        sq_dists = ((points - point) ** 2).sum(axis=1)
        nearest = [
            i
            for i in np.argsort(sq_dists.round(9), kind="stable")
            if spaces[i] == space
        ][:k]
        expected.append(
            (values[nearest].mean(), sq_dists[nearest].max() ** 0.5)
            if nearest
            else (np.nan, np.nan)
        )

    candidates = make(
        "space int, point array<double>, value double", spaces, points.tolist(), values
    )
    actual = with_knn_mean(
        candidates,
        make("space int, point array<double>", query_spaces, queries.tolist()),
        k,
        cell_rows=8,
    )
    assert_same_values(
        actual, mean=np.array(expected)[:, 0], radius=np.array(expected)[:, 1]
    )


def test_comparison_count_is_bounded_when_tree_exceeds_max_levels(make, monkeypatch):
    pair_counts = []
    original_compare = neighbors._compare

    def count_comparisons(candidate_df, query_df, k):
        join_keys = ["space", "cell", "block"]
        pair_counts.append(
            len(
                to_pandas(candidate_df.select(join_keys)).merge(
                    to_pandas(query_df.select(join_keys))
                )
            )
        )
        return original_compare(candidate_df, query_df, k)

    monkeypatch.setattr(neighbors, "_MAX_LEVELS", 3)
    monkeypatch.setattr(neighbors, "_POINTS_PER_TASK", 300)
    monkeypatch.setattr(neighbors, "_compare", count_comparisons)
    rng = np.random.default_rng(5)
    points = rng.random((4000, 2))
    queries = rng.random((100, 2))
    values = rng.normal(size=4000)
    candidates = make(
        "space int, point array<double>, value double",
        [0] * 4000,
        points.tolist(),
        values,
    )
    actual = with_knn_mean(
        candidates,
        make("space int, point array<double>", [0] * 100, queries.tolist()),
        3,
        16,
    )
    assert_same_values(
        actual,
        mean=values[
            ((queries[:, None] - points) ** 2).sum(axis=2).argsort()[:, :3]
        ].mean(axis=1),
    )
    assert sum(pair_counts) / 100 < 60


@pytest.mark.parametrize("reach", [np.inf, 0.05])
def test_dot_product_filter_prunes_most_pairs_and_keeps_ties_far_from_origin(reach):
    rng = np.random.default_rng(6)
    points, queries = (
        1e6 + rng.integers(0, 30, (count, 3)) / 7 for count in (1000, 200)
    )
    sq_dists = ((queries[:, None] - points) ** 2).sum(axis=2).round(9)
    required_mask = sq_dists <= np.minimum(np.sort(sq_dists)[:, 4:5], reach)
    candidate_mask = np.zeros_like(required_mask)
    candidate_mask[
        neighbors._find_candidate_pairs(queries, np.full(200, reach), points, 5)
    ] = True
    assert (
        required_mask.any()
        and candidate_mask[required_mask].all()
        and candidate_mask.mean() < 0.01
    )
