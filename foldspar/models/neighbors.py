"""Exact k-nearest-neighbour search at any scale, without a cross join.

A k-d tree partitions the space into cells of a few thousand candidates. Each query first searches its own cell to
get an upper bound on its search radius (``reach``, a squared distance), then searches only the other cells within
that radius. The top of the tree is fitted on a bounded sample. Tasks split its cells further, each from its own
sample, to the depth the data requires. The tree affects performance only, never the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin
from foldspar.operators.matrices import group_row_indices, to_matrix
from foldspar.operators.splits import in_sample

# Squared distances that are equal to this many decimals count as ties, which are broken by the smaller id.
DISTANCE_DECIMALS = 9

# Maximum number of tree levels fitted and held in memory at once.
_MAX_LEVELS = 14
_SAMPLES_PER_CELL = 32
_QUERY_CHUNK_SIZE = 64
_QUERIES_PER_BATCH = 1024
_POINTS_PER_TASK = 1 << 20
_MERGED_NEIGHBORS = 1 << 16

# Conservative error bound for a squared distance computed from inner products, relative to the points' squared norms.
_PRODUCT_ERROR = 1e-12

_NEIGHBORS_SCHEMA = "query bigint, reach double, id array<bigint>, value array<double>, squared array<double>"


@dataclass(frozen=True)
class _Cells:
    """Bounding boxes ``low < x <= high`` of a complete binary tree. Node n has children 2n and 2n + 1."""

    low: np.ndarray
    high: np.ndarray
    levels: int

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> "_Cells":
        low, high = (
            np.full((2 << levels, sample.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        node_points = {1: sample}
        for node in range(1, 1 << levels):
            points = node_points.pop(node)
            children = [2 * node, 2 * node + 1]
            axis = points.std(axis=0).argmax() if len(points) else 0
            split = np.median(points[:, axis]) if len(points) else high[node, axis]
            low[children], high[children] = low[node], high[node]
            high[children[0], axis] = low[children[1], axis] = split
            node_points |= {
                children[0]: points[points[:, axis] <= split],
                children[1]: points[points[:, axis] > split],
            }
        return cls(low, high, levels)

    def near(
        self, x: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, zero-based cell index) pairs for the cells within each point's squared radius.

        A point with a NaN radius matches only the cell that contains it.
        """
        point_idx = np.arange(len(x))
        nodes = np.ones(len(x), np.int64)
        limit = sq_radii + 10.0**-DISTANCE_DECIMALS
        for _ in range(self.levels):
            point_idx = point_idx.repeat(2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            below = self.low[nodes] - x[point_idx]
            above = x[point_idx] - self.high[nodes]
            sq_dists = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
            in_range = (sq_dists <= limit[point_idx]) | (
                (below < 0) & (above <= 0)
            ).all(axis=1)
            point_idx = point_idx[in_range]
            nodes = nodes[in_range]
        return point_idx, nodes - (1 << self.levels)

    def descend(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Repeat each row for every cell matched by :meth:`near`, appending that cell's index bits to ``cell``."""
        row_idx, cells = self.near(
            to_matrix(rows["point"]), to_matrix(rows["reach"])[:, 0]
        )
        child_cells = rows["cell"].to_numpy()[row_idx] << self.levels | cells
        return (
            rows.take(row_idx)
            .drop_columns("cell")
            .append_column("cell", pa.array(child_cells))
        )


class _KDTree:
    """A k-d tree of any depth. Only the top is serialised with tasks; lower tiers are tables of subtrees by cell."""

    def __init__(self, points: DataFrame, num_points: int, levels: int):
        def sample_points(depth: int) -> DataFrame:
            fraction = (_SAMPLES_PER_CELL << depth) / max(num_points, 1)
            return points.filter(in_sample(["space", "id"], fraction)).select("point")

        top_levels = min(levels, _MAX_LEVELS)
        self.top = _Cells.fit(
            to_matrix(sample_points(top_levels).toArrow()["point"].combine_chunks()),
            top_levels,
        )
        self.tiers = []
        for start_level in range(top_levels, levels, _MAX_LEVELS):
            tier_levels = min(levels - start_level, _MAX_LEVELS)
            subtrees_df = pin(
                _fit_subtrees(
                    self.locate(sample_points(start_level + tier_levels)), tier_levels
                )
            )
            self.tiers.append(
                (
                    subtrees_df,
                    tier_levels,
                    (num_points >> start_level) // _POINTS_PER_TASK + 1,
                )
            )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the ``cell`` containing each point. Rows with a ``reach`` are repeated for every cell in that radius."""
        top = self.top
        input_df = (
            rows if "reach" in rows.columns else rows.withColumn("reach", F.lit(np.nan))
        )
        located_df = input_df.withColumn("cell", F.lit(0).cast("bigint"))
        located_df = located_df.mapInArrow(
            lambda batches: map(top.descend, batches), located_df.schema
        )
        for tier in self.tiers:
            located_df = _descend_tier(located_df, *tier)
        return located_df.select(*rows.columns, "cell")


def _fit_subtrees(sample_df: DataFrame, levels: int) -> DataFrame:
    def fit_subtree(points: pa.Table) -> pa.Table:
        cells = _Cells.fit(to_matrix(points["point"].combine_chunks()), levels)
        return pa.table(
            {
                "cell": points["cell"][:1],
                "boxes": [np.array([cells.low, cells.high]).tobytes()],
            }
        )

    return sample_df.groupBy("cell").applyInArrow(
        fit_subtree, "cell bigint, boxes binary"
    )


def _descend_tier(
    rows: DataFrame, subtrees_df: DataFrame, levels: int, num_salts: int
) -> DataFrame:
    """Route rows through one tier of subtrees.

    Each cell's rows are salted into buckets, with a copy of the cell's subtree sorted ahead of each bucket.
    A cell without a subtree is not split.
    """

    def descend_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_cell, subtree = None, None
        for cell, group in (
            (cell, batch.take(idx))
            for batch in batches
            for cell, idx in group_row_indices(batch["cell"])
        ):
            if group["boxes"][0].is_valid:
                boxes = np.frombuffer(group["boxes"][0].as_py()).reshape(
                    2, 2 << levels, -1
                )
                current_cell = cell
                subtree = _Cells(*boxes, levels)
            points = group.filter(group["boxes"].is_null()).drop_columns("boxes")
            if len(points) and cell == current_cell:
                yield subtree.descend(points)
            elif len(points):
                yield points.drop_columns("cell").append_column(
                    "cell", pa.repeat(cell << levels, len(points))
                )

    replicated_df = subtrees_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_df = rows.withColumn(
        "piece", F.pmod(F.hash("point"), F.lit(num_salts))
    ).unionByName(replicated_df, True)
    sorted_df = (
        salted_df.repartition("cell", "piece")
        .sortWithinPartitions("cell", F.isnull("boxes"))
        .drop("piece")
    )
    return sorted_df.mapInArrow(descend_partition, rows.schema)


def with_knn_mean(
    candidates: DataFrame, queries: DataFrame, k: int, cell_rows: int = 1024
) -> DataFrame:
    """Add the ``mean`` value of each query's ``k`` nearest candidates and the distance to the farthest, ``radius``.

    Both DataFrames need an integer ``space`` and a ``point`` (an array of doubles). Points are only compared within
    the same space. Candidates also need a bigint ``id``, unique per space, and a ``value``. A query uses all
    candidates if there are fewer than k, and gets nulls if there are none. Duplicate points count separately.
    """
    if k < 1:
        raise ValueError("the number of neighbours must be positive")
    # Only the first k duplicates of a point can be neighbours. Spark also applies this limit before the shuffle.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("space", "point").orderBy("id")
    )
    eligible_df = candidates.select(
        "space",
        "point",
        "id",
        F.col("value").cast("double"),
        duplicate_rank.alias("place"),
    )
    eligible_df = pin(eligible_df.filter(F.col("place") <= k).drop("place"))
    num_points, num_spaces = eligible_df.agg(
        F.count("*"), F.count_distinct("space")
    ).first()
    tree = _KDTree(
        eligible_df,
        num_points,
        (num_points // max(num_spaces, 1) // max(cell_rows, 4 * k)).bit_length(),
    )

    located_df = pin(tree.locate(eligible_df))
    sizes_df = pin(
        located_df.groupBy("space", "cell").agg(
            F.ceil(F.count("*") / (2 * cell_rows)).alias("blocks")
        )
    )
    blocks_df = lookup(located_df, sizes_df, ["space", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )

    def search_cells(query_df: DataFrame) -> DataFrame:
        sized_df = lookup(query_df, sizes_df, ["space", "cell"], "inner")
        return _compare(
            blocks_df,
            sized_df.withColumn("block", F.expr("explode(sequence(0, blocks - 1))")),
            k,
        )

    query_cells_df = tree.locate(queries.select("space", "point").distinct())
    indexed_df = pin(
        query_cells_df.withColumn("query", F.monotonically_increasing_id())
    )
    first_pass_df = pin(search_cells(indexed_df.withColumn("reach", F.lit(np.inf))))
    radii_df = first_pass_df.groupBy("query").agg(F.min("reach").alias("reach"))
    bounded_df = indexed_df.join(radii_df, "query", "left").fillna(np.inf, "reach")
    nearby_cells_df = tree.locate(bounded_df.withColumnRenamed("cell", "home")).filter(
        "cell != home"
    )

    neighbors_df = first_pass_df.union(search_cells(nearby_cells_df)).drop("reach")
    batched_df = neighbors_df.withColumn(
        "lot", F.expr(f"query DIV {_MERGED_NEIGHBORS // k + 1}")
    )
    stats_df = batched_df.groupBy("lot").applyInArrow(
        lambda batch: _aggregate_neighbors(batch, k),
        "query bigint, mean double, radius double",
    )
    return lookup(
        queries,
        indexed_df.join(stats_df, "query").drop("query", "cell"),
        ["space", "point"],
    )


def _nearest(
    queries: np.ndarray, squared: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k nearest pairs, ordered by query and then by distance."""
    order = np.lexsort((ids, squared.round(DISTANCE_DECIMALS), queries))
    return order[
        np.arange(len(order)) - queries[order].searchsorted(queries[order]) < k
    ]


def _aggregate_neighbors(neighbors: pa.Table, k: int) -> pa.Table:
    """Merge the per-block neighbour lists and return the mean and radius of each query's k nearest."""
    [batch] = neighbors.combine_chunks().to_batches()
    pairs = {name: batch[name].flatten() for name in ("id", "value", "squared")}
    pairs["query"] = batch["query"].take(batch["id"].value_parent_indices())
    top_k = pa.table(pairs).take(
        _nearest(*[pairs[name].to_numpy() for name in ("query", "squared", "id")], k)
    )
    stats = top_k.group_by("query", use_threads=False).aggregate(
        [("value", "mean"), ("squared", "last")]
    )
    return pa.table(
        {
            "query": stats["query"],
            "mean": stats["value_mean"],
            "radius": np.sqrt(stats["squared_last"]),
        }
    )


def _find_candidate_pairs(
    query_points: np.ndarray, sq_radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, point) index pairs covering each query's k nearest within its radius, with few false positives.

    Other pairs are pruned with a matrix product, allowing for floating-point error and the rounding used for ties.
    """
    query_points = query_points - points[0]
    points = points - points[0]
    query_sq = (query_points**2).sum(axis=1)
    point_sq = (points**2).sum(axis=1)
    tolerance = 2 * 10.0**-DISTANCE_DECIMALS + _PRODUCT_ERROR * (
        query_sq + point_sq.max()
    )
    left = np.c_[query_points, query_sq, np.ones(len(query_sq))]
    right = np.c_[-2 * points, np.ones(len(points)), point_sq].T
    pair_idx = []
    for start in range(0, len(query_points), _QUERY_CHUNK_SIZE):
        chunk = slice(start, start + _QUERY_CHUNK_SIZE)
        approx_sq_dists = left[chunk] @ right
        limits = sq_radii[chunk]
        if len(points) > k and np.isinf(limits).any():
            limits = np.minimum(limits, np.partition(approx_sq_dists, k - 1)[:, k - 1])
        pair_idx.append(
            start * len(points)
            + np.flatnonzero(~(approx_sq_dists > (limits + tolerance[chunk])[:, None]))
        )
    return np.divmod(np.concatenate(pair_idx), len(points))


def _compare(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query and block, return up to k nearest candidates within ``reach``, and a new reach if k are found.

    Each task holds one block in memory at a time.
    """

    def search_block(
        block: pa.RecordBatch, query_batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        query_points = to_matrix(query_batch["point"])
        points = to_matrix(block["point"])
        sq_radii = query_batch["reach"].to_numpy()
        query_idx, point_idx = _find_candidate_pairs(query_points, sq_radii, points, k)
        sq_dists = sum(
            (q[query_idx] - p[point_idx]) ** 2
            for q, p in zip(query_points.T, points.T, strict=True)
        )
        selected = np.flatnonzero(
            sq_dists.round(DISTANCE_DECIMALS) <= sq_radii[query_idx]
        )
        selected = selected[
            _nearest(
                query_idx[selected],
                sq_dists[selected],
                block["id"].to_numpy()[point_idx[selected]],
                k,
            )
        ]
        matched_queries, counts = np.unique(query_idx[selected], return_counts=True)
        offsets = np.r_[0, counts.cumsum()].astype(np.int32)
        sq_dists = sq_dists[selected]
        new_sq_radii = np.where(
            counts == k, sq_dists[offsets[1:] - 1].round(DISTANCE_DECIMALS), np.inf
        )
        neighbors = {
            name: block[name].take(point_idx[selected]) for name in ("id", "value")
        } | {"squared": pa.array(sq_dists)}
        list_cols = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in neighbors.items()
        }
        return pa.record_batch(
            {"query": query_batch["query"].take(matched_queries), "reach": new_sq_radii}
            | list_cols
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, buffered = None, []
        for batch in batches:
            for tile, idx in group_row_indices(batch["tile"]):
                rows = batch.take(idx)
                current_tile, buffered = tile, [
                    *(buffered if tile == current_tile else []),
                    rows.filter(rows["query"].is_null()),
                ]
                block = pa.concat_batches(buffered)
                query_batch = rows.filter(rows["query"].is_valid())
                for start in range(
                    0, len(query_batch) if len(block) else 0, _QUERIES_PER_BATCH
                ):
                    yield search_block(
                        block, query_batch.slice(start, _QUERIES_PER_BATCH)
                    )

    union_df = candidates.unionByName(queries, allowMissingColumns=True)
    tiles_df = union_df.selectExpr(
        "concat_ws(' ', space, cell, block) AS tile",
        "point",
        "id",
        "value",
        "query",
        "reach",
    )
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions(
        "tile", F.asc_nulls_first("query")
    )
    return sorted_df.mapInArrow(search_partition, _NEIGHBORS_SCHEMA)
