import numpy as np
import pytest

from foldspar.models.leafwise.histograms import SplitNode, leaf_rows, assign_leaves


@pytest.mark.parametrize("leaves", [1, 2, 15, 64, 65])
def test_assign_leaves_matches_tree_traversal(leaves):
    rng = np.random.default_rng(leaves)
    splits = []
    leaf_ids = [0]
    for k in range(1, leaves):
        splits.append(
            SplitNode(leaf_ids.pop(rng.integers(k)), int(rng.integers(3)), rng.bytes(5))
        )
        leaf_ids += [2 * k - 1, 2 * k]
    bins = rng.integers(40, size=(3, 2000))
    actual = assign_leaves(splits, bins.__getitem__, 2000)
    assert all(
        (actual[indices] == leaf).all()
        for leaf, indices in leaf_rows(splits, bins, np.arange(2000)).items()
    )
