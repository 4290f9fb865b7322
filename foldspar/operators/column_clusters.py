"""Hierarchical clustering of the features in an array column by Spearman rank correlation.

All features are ranked in one sort and feature pairs are never expanded into rows, so shuffle size is linear rather
than quadratic in the number of features. Only the correlation matrix is collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.operators.joins import lookup_with_key_counts
from foldspar.operators.materialize import create_small_dataframe
from foldspar.operators.matrices import pivot_to_vectors
from foldspar.operators.moments import moments
from foldspar.operators.ranks import distribution, mid_rank


class Merge(NamedTuple):
    """A merge of two clusters. Leaf IDs are zero-based array indices, and each merge is assigned the next ID."""

    cluster: int
    left: int
    right: int
    distance: float
    members: list[int]


def rank_correlations(
    df: DataFrame, id_col: str, vector_col: str, n_features: int
) -> np.ndarray | None:
    """Return the Spearman correlation matrix over arrays of ``n_features`` non-null values, or None if none exist.

    ``id_col`` must be unique. Ties get their average rank, and all correlations of a constant feature are 0.
    """
    complete = df.filter(
        (F.size(vector_col) == n_features) & F.forall(vector_col, F.isnotnull)
    )
    exploded = complete.select(
        F.col(id_col).alias("row"), F.posexplode(vector_col).alias("place", "value")
    )
    ranks = distribution(exploded, "value", ["place"]).select(
        "place", "value", "n", mid_rank().alias("rank")
    )
    ranked = lookup_with_key_counts(exploded, ranks, ["place", "value"], "n").select(
        "row", "place", "rank"
    )
    summary = moments(pivot_to_vectors(ranked, n_features), ["vector"])
    if summary is None:
        return None
    scale = np.where(summary.std > 0, summary.std, 1.0)
    return np.clip(summary.scatter / summary.n / np.outer(scale, scale), -1, 1)


def average_linkage(distances: np.ndarray) -> Iterator[Merge]:
    """Yield the merges of average-linkage clustering, breaking ties by the lowest member indices."""
    dist = distances + np.diag(np.full(len(distances), np.inf))
    cluster_ids = list(range(len(dist)))
    members = [[idx] for idx in range(len(dist))]
    for cluster_id in range(len(dist), 2 * len(dist) - 1):
        i, j = pair = sorted(np.unravel_index(dist.argmin(), dist.shape))
        merged_members = sorted(members[i] + members[j])
        yield Merge(
            cluster_id,
            *sorted(cluster_ids[idx] for idx in pair),
            float(dist[i, j]),
            merged_members
        )
        dist[i] = dist[:, i] = np.average(
            dist[pair], axis=0, weights=[len(members[idx]) for idx in pair]
        )
        dist[j] = dist[:, j] = np.inf
        cluster_ids[i], members[i] = cluster_id, merged_members


def cluster_positions(
    df: DataFrame, id_col: str, vector_col: str, n_features: int
) -> DataFrame:
    """Cluster features by the distance ``1 - |Spearman correlation|`` and return one row per :class:`Merge`."""
    correlations = rank_correlations(df, id_col, vector_col, n_features)
    merges = (
        [] if correlations is None else list(average_linkage(1 - np.abs(correlations)))
    )
    schema = "cluster int, left_cluster int, right_cluster int, distance double, members array<int>"
    return create_small_dataframe(df.sparkSession, merges, schema)
