"""Leaf-wise (best-first) tree growth from histograms.

Splitting one leaf at a time would need a pass over the data per leaf. Instead, each pass speculatively expands all
leaves that could still be among the best, then recomputes the split order. This yields the same tree as sequential
growth in roughly one pass per level. Only the smaller child of a split is aggregated; its sibling is derived by
histogram subtraction.
"""

import heapq
import math
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from foldspar.models.leafwise.bins import MISSING, UNSEEN
from foldspar.models.leafwise.histograms import SplitNode, Histogram, HistogramRequest
from foldspar.sources.saved import Saveable

# Maximum number of bin combinations for which the whole tree is built from one joint histogram in a single pass.
MAX_JOINT_CELLS = 1 << 17

# Gains below this fraction of the unsplit node's score are treated as numerical noise.
_EPSILON = 1e-12


class _SplitCandidate(NamedTuple):
    gain: float
    feature: int
    left: np.ndarray
    right: np.ndarray
    left_sums: np.ndarray
    all_known: bool


class Split(NamedTuple):
    """A node's selected split. ``left_bins`` is a bitset with one bit per bin of the feature."""

    gain: float
    feature: int
    left_bins: bytes
    left_sums: np.ndarray


@dataclass
class Node:
    """A tree node and its best ``split``. ``children`` is populated even if the final tree does not use the split."""

    sums: np.ndarray
    depth: int
    histogram: Histogram | None = None
    split: Split | None = None
    children: list["Node"] = field(default_factory=list)


class GrownTree(NamedTuple):
    """A tree's splits and its nodes, with the nodes indexed by ID."""

    forks: list[SplitNode]
    nodes: list[Node]


GrowthGenerator = Generator[HistogramRequest, Sequence[Histogram], GrownTree]


@dataclass(frozen=True)
class TreeGrower(Saveable):
    """Leaf-wise tree builder. The L2 ``penalty`` is added to each leaf's Hessian sum (row count for squared error).

    Categories are sorted by ``residual / (hessian + category_smoothing)``, and a split sends a prefix or suffix of
    that order left (Fisher, 1958). Null is treated as a regular category. Unseen categories and those with fewer than
    ``min_category_rows`` rows in the node go right. Missing numeric values go to the side with the higher gain, or to
    the larger child if the node had none during training.
    """

    leaves: int = 31
    max_depth: int | None = None
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    penalty: float = 1.0
    category_smoothing: float = 10.0
    min_category_rows: int = 1

    def __post_init__(self) -> None:
        if (
            self.leaves < 2
            or self.min_leaf_rows < 1
            or min(self.min_gain, self.penalty, self.category_smoothing) < 0
        ):
            raise ValueError(
                "a tree needs two leaves of at least one row, and settings that are not negative"
            )

    def steps(self, sums: np.ndarray, smoothing: float | None = None) -> np.ndarray:
        """Compute the Newton step for each output from the summed gradient statistics."""
        n_outputs = len(sums) // 2
        hessian = sums[n_outputs : 2 * n_outputs] + (
            self.penalty if smoothing is None else smoothing
        )
        return sums[:n_outputs] / np.where(hessian > 0, hessian, np.inf)

    def grow(self, bin_counts: Mapping[int, int], numeric: int) -> GrowthGenerator:
        """Yield histogram requests until the tree is complete. Features indexed below ``numeric`` are numeric."""
        builder = self._grow_in_passes(bin_counts, numeric)
        if math.prod(bin_counts.values()) > MAX_JOINT_CELLS:
            return (yield from builder)
        [joint_hist] = yield HistogramRequest(bin_counts)
        bins = dict(
            zip(
                bin_counts,
                np.unravel_index(joint_hist.cells, list(bin_counts.values())),
                strict=True,
            )
        )
        try:
            request = next(builder)
            while True:
                request = builder.send(
                    request.answer(
                        bins, joint_hist.sums, np.arange(len(joint_hist.cells))
                    )
                )
        except StopIteration as stop:
            return stop.value

    def _grow_in_passes(
        self, bin_counts: Mapping[int, int], numeric: int
    ) -> GrowthGenerator:
        def expand_node(node: Node, histogram: Histogram) -> None:
            node.histogram = histogram
            node.split = (
                self._best_split(node, bin_counts, numeric)
                if self._may_split(node)
                else None
            )
            if node.split:
                child_sums = node.split.left_sums, node.sums - node.split.left_sums
                node.children = [Node(sums, node.depth + 1) for sums in child_sums]

        [histogram] = yield HistogramRequest(bin_counts, leaves=[0])
        root = Node(
            histogram.sums[:, histogram.cells < next(iter(bin_counts.values()))].sum(
                axis=1
            ),
            0,
        )
        expand_node(root, histogram)
        while True:
            splits, nodes = self._best_first(root)
            pending = {
                min(2 * k - 1, 2 * k, key=lambda child: nodes[child].sums[-1]): nodes[
                    split.node
                ]
                for k, split in enumerate(splits[: self.leaves - 2], 1)
                if any(
                    child.histogram is None and self._may_split(child)
                    for child in nodes[split.node].children
                )
            }
            if not pending:
                return GrownTree(splits, nodes)
            histograms = yield HistogramRequest(bin_counts, splits, list(pending))
            for (smaller_id, parent), histogram in zip(
                pending.items(), histograms, strict=True
            ):
                for child in parent.children:
                    expand_node(
                        child,
                        (
                            histogram
                            if child is nodes[smaller_id]
                            else parent.histogram - histogram
                        ),
                    )

    def _best_first(self, root: Node) -> GrownTree:
        """Build the tree from the splits found so far, highest gain first. Unexpanded nodes remain leaves."""
        splits, nodes = [], [root]
        heap = [(-root.split.gain, 0)] if root.split else []
        while heap and len(splits) < self.leaves - 1:
            _, node_id = heapq.heappop(heap)
            splits.append(
                SplitNode(
                    node_id,
                    nodes[node_id].split.feature,
                    nodes[node_id].split.left_bins,
                )
            )
            for child in nodes[node_id].children:
                if child.split:
                    heapq.heappush(heap, (-child.split.gain, len(nodes)))
                nodes.append(child)
        return GrownTree(splits, nodes)

    def _may_split(self, node: Node) -> bool:
        return node.sums[-1] >= 2 * self.min_leaf_rows and node.depth < (
            self.max_depth or math.inf
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return (sums[: len(sums) // 2] * self.steps(sums)).sum(axis=0)

    def _best_split(
        self, node: Node, bin_counts: Mapping[int, int], numeric: int
    ) -> Split | None:
        # Break ties within a feature in favour of the smaller left child, so unseen values go to the larger one.
        candidates = self._best_cuts(node, bin_counts, numeric)
        best = max(
            candidates,
            key=lambda split: (split.gain, -split.feature, -split.left_sums[-1]),
            default=None,
        )
        if best is None:
            return None
        goes_left = np.zeros(bin_counts[best.feature], bool)
        goes_left[best.left] = True
        if best.feature < numeric and len(best.right):
            # Place the threshold midway between the last left bin and the first right bin.
            goes_left[MISSING + 1 : (best.left[-1] + best.right[0] + 1) // 2] = True
            goes_left[MISSING] |= (
                best.all_known and 2 * best.left_sums[-1] > node.sums[-1]
            )
        return Split(
            best.gain,
            best.feature,
            np.packbits(goes_left, bitorder="little").tobytes(),
            best.left_sums,
        )

    def _best_cuts(
        self, node: Node, bin_counts: Mapping[int, int], numeric: int
    ) -> Iterator[_SplitCandidate]:
        """Yield the best split candidate for each feature and bin ordering, if it exceeds the minimum gain."""
        parent_score = self._worth(node.sums)
        offsets = np.cumsum([0, *bin_counts.values()])
        bounds = node.histogram.cells.searchsorted(offsets)
        for feature, offset, low, high in zip(bin_counts, offsets, bounds, bounds[1:]):
            bins = node.histogram.cells[low:high] - offset
            sums = node.histogram.sums[:, low:high]
            for order in (
                _numeric_bin_orders(bins)
                if feature < numeric
                else self._category_orders(bins, sums)
            ):
                sorted_bins = bins[order]
                left = sums[:, order].cumsum(axis=1)
                right = node.sums[:, None] - left
                is_valid = np.minimum(left[-1], right[-1]) >= self.min_leaf_rows
                if feature < numeric:
                    # A left child of only missing values has no threshold; the other order isolates them on the right.
                    is_valid &= sorted_bins != MISSING
                gains = (
                    self._worth(left) + self._worth(right) - parent_score
                ) * is_valid
                if gains.max(initial=0) > max(self.min_gain, _EPSILON * parent_score):
                    end = gains.argmax() + 1
                    yield _SplitCandidate(
                        gains.max(),
                        feature,
                        sorted_bins[:end],
                        sorted_bins[end:],
                        left[:, end - 1],
                        bins[0] != MISSING,
                    )

    def _category_orders(
        self, bins: np.ndarray, sums: np.ndarray
    ) -> Iterator[np.ndarray]:
        eligible = np.flatnonzero(
            (bins != UNSEEN) & (sums[-1] >= self.min_category_rows)
        )
        for steps in self.steps(sums[:, eligible], self.category_smoothing):
            order = eligible[np.argsort(steps, kind="stable")]
            yield from (order, order[::-1])


def _numeric_bin_orders(bins: np.ndarray) -> list[np.ndarray]:
    """Return ascending bin orders: one without the missing bin (sent right) and, if present, one with it first."""
    non_missing = np.flatnonzero(bins != MISSING)
    return (
        [non_missing]
        if len(non_missing) == len(bins)
        else [non_missing, np.arange(len(bins))]
    )
