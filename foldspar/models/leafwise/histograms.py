"""Executor-side routines that route blocks of binned rows through trees and aggregate their gradients.

Gradients are quantised so that double-precision sums are exact. Histograms are therefore independent of partitioning,
and a leaf's histogram is exactly its parent's minus its sibling's.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from foldspar.models.softmax import class_probabilities
from foldspar.operators.matrices import Arrays, uniform_draws

# Bin indices by (feature, row), as a full matrix or a mapping for a subset of features.
BinMatrix = np.ndarray | Mapping[int, np.ndarray]

# Aggregate in a dense array up to this many cells per input value; beyond that, sorting is cheaper.
_CELLS_PER_VALUE = 16

# Maximum leaf count for bitmask traversal, which uses one bit of a machine word per leaf.
_MAX_MASKED_LEAVES = 64


@dataclass(frozen=True)
class Histogram:
    """Sparse histogram of sorted non-empty ``cells`` and their ``sums``, indexed by (statistic, cell).

    The statistics are one residual per output, then one Hessian per output (classification only), then the row count.
    """

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, stats: np.ndarray) -> "Histogram":
        if cells.max(initial=0) < _CELLS_PER_VALUE * len(cells):
            cell_ids = np.arange(cells.max() + 1)
        else:
            cell_ids, cells = np.unique(cells, return_inverse=True)
        sums = np.array(
            [np.bincount(cells, stat, len(cell_ids)) for stat in stats], float
        )
        return cls(cell_ids[sums[-1] > 0], sums[:, sums[-1] > 0])

    def __add__(self, other: "Histogram") -> "Histogram":
        return self.of(
            np.concatenate([self.cells, other.cells]),
            np.hstack([self.sums, other.sums]),
        )

    def __sub__(self, other: "Histogram") -> "Histogram":
        return self + Histogram(other.cells, -other.sums)


class SplitNode(NamedTuple):
    """A split of ``node``. A row goes left if its bin for ``feature`` is set in the ``left_bins`` bitset."""

    node: int
    feature: int
    left_bins: bytes


def leaf_rows(
    splits: Sequence[SplitNode], bins: BinMatrix, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Group row indices by leaf. The k-th split creates nodes 2k - 1 and 2k."""
    rows_by_node = {0: rows}
    for k, (node, feature, left_bins) in enumerate(splits, 1):
        node_rows = rows_by_node.pop(node)
        node_bins = bins[feature][node_rows]
        goes_left = (
            np.frombuffer(left_bins, np.uint8)[node_bins >> 3] >> (node_bins & 7) & 1
        ).astype(bool)
        rows_by_node[2 * k - 1], rows_by_node[2 * k] = (
            node_rows[goes_left],
            node_rows[~goes_left],
        )
    return rows_by_node


def _leaf_masks(
    splits: Sequence[SplitNode],
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a tree's leaf IDs and a bitmask of reachable leaves for each bin of each split feature."""
    leaves = sorted(set(range(2 * len(splits) + 1)) - {split.node for split in splits})
    full_mask = (1 << len(leaves)) - 1
    mask_type = np.min_scalar_type(full_mask).type
    node_masks = {leaf: mask_type(1 << bit) for bit, leaf in enumerate(leaves)}
    masks = {}
    for k, (node, feature, left_bins) in reversed(list(enumerate(splits, 1))):
        node_masks[node] = node_masks[2 * k - 1] | node_masks[2 * k]
        goes_left = np.unpackbits(np.frombuffer(left_bins, np.uint8), bitorder="little")
        masks[feature] = masks.get(feature, full_mask) & np.where(
            goes_left, ~node_masks[2 * k], ~node_masks[2 * k - 1]
        )
    return np.array(leaves), masks


def assign_leaves(
    splits: Sequence[SplitNode], get_bins: Callable[[int], np.ndarray], n_rows: int
) -> np.ndarray:
    """Return each row's leaf ID, which is the only leaf reachable from all of the row's feature bins."""
    if not 0 < len(splits) < _MAX_MASKED_LEAVES:
        leaf_ids = np.zeros(n_rows, np.intp)
        bins = {split.feature: get_bins(split.feature) for split in splits}
        for leaf, rows in leaf_rows(splits, bins, np.arange(n_rows)).items():
            leaf_ids[rows] = leaf
        return leaf_ids
    leaves, masks = _leaf_masks(splits)
    leaf_bits = np.bitwise_and.reduce(
        [mask.take(get_bins(feature)) for feature, mask in masks.items()]
    )
    return leaves.take(np.bitwise_count(leaf_bits - 1).astype(np.intp))


def _make_bin_getter(bins: BinMatrix, rows: np.ndarray) -> Callable[[int], np.ndarray]:
    return cache(lambda feature: bins[feature].take(rows).astype(np.intp))


class Tree(NamedTuple):
    """A fitted tree: splits in creation order and leaf values indexed by (node, output)."""

    forks: Sequence[SplitNode]
    values: np.ndarray


def add_trees(
    scores: np.ndarray, trees: Sequence[Tree], bins: BinMatrix, rows: np.ndarray
) -> np.ndarray:
    """Return a copy of the (output, row) scores with the trees' predictions added for the given rows."""
    scores, row_scores, get_bins = (
        scores.copy(),
        scores.take(rows, axis=1),
        _make_bin_getter(bins, rows),
    )
    for splits, values in trees:
        row_scores += values.T.take(assign_leaves(splits, get_bins, len(rows)), axis=1)
    for output_scores, values in zip(scores, row_scores, strict=True):
        output_scores[rows] = values
    return scores


class HistogramRequest(NamedTuple):
    """Request for the histograms needed to grow a tree. ``sizes`` maps each candidate feature to its number of bins.

    Produces one histogram per entry in ``leaves``, with the features' bins concatenated. If ``leaves`` is empty, it
    produces a single joint histogram over the Cartesian product of the features' bins.
    """

    sizes: Mapping[int, int]
    forks: Sequence[SplitNode] = ()
    leaves: Sequence[int] = ()

    def answer(
        self, bins: BinMatrix, stats: np.ndarray, rows: np.ndarray
    ) -> list[Histogram]:
        bin_counts = list(self.sizes.values())
        if not self.leaves:
            return [
                Histogram.of(
                    np.ravel_multi_index(
                        [bins[f][rows] for f in self.sizes], bin_counts
                    ),
                    stats[:, rows],
                )
            ]
        get_bins = _make_bin_getter(bins, rows)
        leaf_ids = assign_leaves(self.forks, get_bins, len(rows))
        offsets = np.cumsum([0, *bin_counts])

        def build_leaf_histogram(indices: np.ndarray) -> Histogram:
            leaf_stats = stats.take(rows[indices], axis=1)
            histograms = [
                Histogram.of(get_bins(feature)[indices], leaf_stats)
                for feature in self.sizes
            ]
            cells = np.concatenate(
                [hist.cells + offset for hist, offset in zip(histograms, offsets)]
            )
            return Histogram(cells, np.hstack([hist.sums for hist in histograms]))

        return [
            build_leaf_histogram(np.flatnonzero(leaf_ids == leaf))
            for leaf in self.leaves
        ]


class Grid(NamedTuple):
    """Quantisation grid of multiples of ``step`` between ``-limit`` and ``limit``."""

    limit: float
    step: float

    @classmethod
    def for_sums(cls, limit: float, n_values: int) -> "Grid":
        """Return the finest grid on which a sum of ``n_values`` values always fits a double's 53-bit significand."""
        return cls(limit, 2.0 ** (math.frexp(limit * n_values)[1] - 52))

    def snap(self, values: np.ndarray) -> np.ndarray:
        return np.rint(np.clip(values, -self.limit, self.limit) / self.step) * self.step


class TrainingTask(NamedTuple):
    """One model's work in a pass. ``newer`` holds trees not yet in the cached scores; ``draw`` seeds row sampling."""

    slot: int
    newer: Sequence[Tree]
    grid: Grid
    draw: tuple[int, int]
    row_share: float
    question: HistogramRequest

    def scores(self, block: Arrays) -> np.ndarray:
        rows = np.flatnonzero(block["members"][self.slot])
        return add_trees(block["scores"][self.slot], self.newer, block["bins"], rows)

    def run(self, block: Arrays) -> list[Histogram]:
        """Return a histogram of summed loss (cell 0: training, cell 1: early stopping), then the requested ones."""
        scores = self.scores(block)
        labels = block["labels"]
        is_member = block["members"][self.slot]
        n_classes = len(scores)
        ones = np.ones(len(labels))
        if n_classes > 1:
            probs = class_probabilities(scores)
            one_hot = np.arange(n_classes)[:, None] == labels
            stats = np.vstack(
                [one_hot - probs, probs * (1 - probs) * n_classes / (n_classes - 1)]
            )
            losses = -np.log((probs * one_hot).sum(axis=0) + np.finfo(float).tiny)
        else:
            stats = labels - scores
            losses = (labels - scores[0]) ** 2
        is_sampled = (
            is_member
            & ~block["stops"]
            & (uniform_draws(block["row_hashes"], *self.draw) < self.row_share)
        )
        histograms = self.question.answer(
            block["bins"],
            np.vstack([self.grid.snap(stats), ones]),
            np.flatnonzero(is_sampled),
        )
        return [
            Histogram.of(
                block["stops"][is_member].astype(int),
                np.array([losses, ones])[:, is_member],
            ),
            *histograms,
        ]
