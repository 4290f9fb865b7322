"""Binning of numeric columns by fixed edges, quantiles or k-means clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.numeric import bin_index
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.operators.ordering import Ordering
from foldspar.operators.ranks import distribution, quantile_arrays
from foldspar.operators.reshape import melt
from foldspar.operators.stages import ColumnStage, Stage, State

# Round edges so that those differing only by floating-point error are deduplicated.
EDGE_DECIMALS = 9

# Clustering starts on a histogram of about this many buckets, regardless of the column's cardinality.
_HISTOGRAM_CELLS = 16_384
_MAX_HISTOGRAM_PASSES = 10_000
_MAX_EXACT_PASSES = 200
_WEIGHTED_MEAN = "sum(n * x) / sum(n) AS mean"


@dataclass(frozen=True)
class Cut(ColumnStage):
    """Bin values by fixed inner edges, returning the zero-based bin index or its entry in ``labels``."""

    edges: Sequence[float]
    closed: str = "right"
    labels: Sequence[str] | None = None

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        bins = {
            out: bin_index(name, self.edges, self.closed)
            for out, name in self.outputs.items()
        }
        if self.labels is not None:
            bins = {
                out: F.get(F.lit(list(self.labels)), index)
                for out, index in bins.items()
            }
        return rows.withColumns(bins)


def quantile_edges(
    value_dist: DataFrame, value: str, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return one row per group of a value distribution, with its distinct rounded quantiles as ``edges``."""
    edges = F.array_distinct(
        F.transform("quantiles", lambda edge: F.round(edge, EDGE_DECIMALS))
    )
    return quantile_arrays(value_dist, value, probabilities, by).select(
        *by, edges.alias("edges")
    )


@dataclass(frozen=True)
class QuantileBins(ColumnStage):
    """Assign values to right-closed bins of roughly equal frequency, merging bins with duplicate edges.

    Each output is a struct of the bin's zero-based ``number`` and its ``midpoint``. Values outside the
    fitted range are assigned to the first or last bin.
    """

    bins: int

    def learn(self, rows: DataFrame, by: list[str]) -> State:
        keys = [*by, "column_name"]
        value_dist = distribution(
            melt(rows, self.inputs, keep=by, cast="double"), "value", keys
        )
        edges = quantile_edges(
            value_dist, "value", [i / self.bins for i in range(self.bins + 1)], keys
        )
        fields = [
            F.max(F.when(F.col("column_name") == name, F.col("edges"))).alias(name)
            for name in self.inputs
        ]
        return {"edges": edges.groupBy(*by).agg(F.struct(*fields).alias("_edges"))}

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        indices, bins = {}, {}
        for out, name in self.outputs.items():
            edges, index = F.col("_edges")[name], F.col(out)
            position = F.greatest(
                F.least(bin_index(name, edges), F.array_size(edges) - 1), F.lit(1)
            )
            indices[out] = F.when(F.isnotnull(name) & edges.isNotNull(), position - 1)
            midpoint = (
                edges[index] + F.coalesce(F.get(edges, index + 1), edges[index])
            ) / 2
            bins[out] = F.struct(index.alias("number"), midpoint.alias("midpoint"))
        return (
            lookup(rows, state["edges"], by)
            .withColumns(indices)
            .withColumns(bins)
            .drop("_edges")
        )


@dataclass(frozen=True)
class KMeansBins(Stage):
    """Bin a column around ``k`` k-means centroids, or fewer if it has fewer distinct values.

    Centroids are initialised from equal-width bins, so the fit is deterministic. Most iterations run on
    a bounded histogram. Exact passes over all values then follow until every centroid is within
    ``tolerance`` of its cluster mean.
    """

    column: str
    k: int
    tolerance: float = 0.01
    output: str = "bin"
    center_output: str = "center"

    handles_groups = False

    def learn(self, rows: DataFrame, by: list[str]) -> State:
        non_null = rows.select(F.col(self.column).cast("double").alias("x")).filter(
            "x IS NOT NULL"
        )
        counts = pin(non_null.groupBy("x").agg(F.count("*").alias("n")))
        n_distinct, low, high = counts.agg(F.count("*"), F.min("x"), F.max("x")).first()
        centroids = np.empty(0)
        if n_distinct:
            centroids = self._polish(
                counts,
                _weighted_kmeans(
                    *self._histogram(counts, n_distinct, low, high), self.k
                ),
            )
        record = (centroids.tolist(), _midpoints(centroids).tolist())
        return {
            "bins": create_small_dataframe(
                rows.sparkSession,
                [record],
                "_centres array<double>, _edges array<double>",
            )
        }

    def apply(self, rows: DataFrame, state: State, by: list[str]) -> DataFrame:
        index = F.when(
            F.array_size("_centres") > 0, bin_index(self.column, F.col("_edges"))
        )
        binned = lookup(rows, state["bins"], []).withColumn(self.output, index)
        return binned.withColumn(
            self.center_output, F.get("_centres", F.col(self.output))
        ).drop("_centres", "_edges")

    def lineage(self) -> dict[str, list[str]]:
        return {self.output: [self.column], self.center_output: [self.column]}

    def _histogram(
        self, counts: DataFrame, n_distinct: int, low: float, high: float
    ) -> list[np.ndarray]:
        """Bucket the distinct values evenly and return each bucket's mean, weight and initial equal-width bin."""
        n_buckets = max(_HISTOGRAM_CELLS, self.k)
        initial_bin = F.least(
            F.floor((F.col("x") - low) / ((high - low) / self.k or 1.0)),
            F.lit(self.k - 1),
        )
        bucket = F.expr(f"(place - 1) * {n_buckets} DIV {n_distinct}")
        grouped = (
            Ordering(["x"])
            .number(counts, "place")
            .groupBy(bucket, initial_bin.alias("start"))
        )
        histogram = (
            grouped.agg(F.expr(_WEIGHTED_MEAN), F.sum("n").alias("weight"))
            .toArrow()
            .sort_by("mean")
        )
        return [histogram[name].to_numpy() for name in ("mean", "weight", "start")]

    def _polish(self, counts: DataFrame, centroids: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_EXACT_PASSES):
            bins = counts.groupBy(bin_index("x", _midpoints(centroids).tolist()))
            bin_stats = (
                bins.agg(F.expr(_WEIGHTED_MEAN), F.max("x").alias("top"))
                .toArrow()
                .sort_by("mean")
            )
            means = bin_stats["mean"].to_numpy()
            maxima = bin_stats["top"].to_numpy()
            n_empty = len(centroids) - len(means)
            if not n_empty and np.allclose(
                means, centroids, rtol=1e-12, atol=self.tolerance
            ):
                return centroids
            # Reinitialise empty clusters at the bin maxima that are furthest from their bin means.
            centroids = np.sort(
                np.concatenate([means, maxima[np.argsort(means - maxima)[:n_empty]]])
            )
        raise RuntimeError(
            f"k-means on {self.column} did not settle within {_MAX_EXACT_PASSES} passes"
        )


def _midpoints(centroids: np.ndarray) -> np.ndarray:
    return (centroids[:-1] + centroids[1:]) / 2


def _weighted_kmeans(
    x: np.ndarray, weights: np.ndarray, start: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm on sorted weighted points, splitting the highest-error cluster when one is empty."""
    k, labels = min(k, len(x)), start
    for _ in range(_MAX_HISTOGRAM_PASSES + k):
        labels = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        centroids = np.bincount(labels, weights * x) / np.bincount(labels, weights)
        if len(centroids) < k:
            squared_errors = np.bincount(labels, weights * (x - centroids[labels]) ** 2)
            worst_cluster = np.where(
                np.bincount(labels) > 1, squared_errors, -1.0
            ).argmax()
            labels = 2 * labels + (
                (labels == worst_cluster) & (x > centroids[worst_cluster])
            )
            continue
        new_labels = np.searchsorted(_midpoints(centroids), x)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return centroids
