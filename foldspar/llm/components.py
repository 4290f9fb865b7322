"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, release

# Nodes with more neighbours than this are hubs. Their edges are salted into buckets of about this size.
_NEIGHBOURS_PER_SALT = 64


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list, where component is the smallest reachable node.

    The smallest node of each component is omitted. The iteration count is logarithmic in the size of the largest
    component. Salting spreads a hub's neighbours across tasks, so one node may be connected to all others.
    """
    non_loops = edge_list.toDF("a", "b").filter("a != b")
    edges = pin(
        non_loops.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
        ).distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        hub_aggs = [
            F.min("other").alias("hub_least"),
            F.ceil(F.count("*") / _NEIGHBOURS_PER_SALT).alias("parts"),
        ]
        hubs = pin(symmetric_edges.groupBy("node").agg(*hub_aggs).filter("parts > 1"))
        next_edges = pin(_small_star(_large_star(symmetric_edges, hubs), hubs))
        release(edges, hubs)
        edges = next_edges
    return edges.withColumnRenamed("other", "component")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a :func:`connected_components` result with new edges whose endpoints are component ids."""
    merged = connected_components(new_edges)
    remapped = lookup(components, merged.toDF("component", "merged"), ["component"])
    return pin(
        remapped.select(
            "node", F.coalesce("merged", "component").alias("component")
        ).union(merged)
    )


def _with_salted_min_neighbour(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    salted_window = Window.partitionBy("node", F.pmod(F.xxhash64("other"), "parts"))
    return lookup(edges, hubs, ["node"]).withColumn(
        "part_least", F.min("other").over(salted_window)
    )


def _large_star(symmetric_edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_salted_min_neighbour(symmetric_edges, hubs).filter(
        "other > node"
    )
    return edges_to_larger.select(
        F.col("other").alias("node"),
        F.least("hub_least", "part_least", "node").alias("other"),
    )


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. A hub keeps one edge per salt bucket."""
    larger_endpoint = F.expr("if(other = part_least, node, other) AS node")
    return (
        _with_salted_min_neighbour(edges, hubs)
        .select(larger_endpoint, F.col("part_least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("node", "true AS larger").union(
        edges.selectExpr("other", "false")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(larger) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )
