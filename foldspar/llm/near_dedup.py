"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Candidate pairs are never materialized, and bucket sizes are not capped:

1. Documents with the same sequence of words are deduplicated into one node.
2. Each band bucket selects its most representative node as pivot. Buckets with the same pivot form a
   neighbourhood, so two candidates are compared about once, however many bands they share.
3. Each neighbourhood is split into blocks of bounded size, each including the pivot. A task verifies a block
   exactly and emits one edge for each node it connects. This resolves any neighbourhood that fits in a
   block, and any group of duplicates that are all similar to their pivot, in linear time.
4. In the remaining neighbourhoods, nodes that share too few shingles with other components are pruned.
   The rest are verified across pairs of blocks, so that no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.bloom import bloom_prefilter
from foldspar.llm.components import connected_components, merge_components
from foldspar.llm.minhash import Similarity, component_labels
from foldspar.llm.rows import (
    filter_kept_rows,
    map_rows,
    repeat_rows,
    row_identity,
    sparse_lookup,
)
from foldspar.llm.text import text_or_empty
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, release
from foldspar.session import get_shuffle_partitions

_MIN_BLOCK_TEXTS = 64


@dataclass(frozen=True)
class BlockSize:
    """Target number of texts and total shingles per block. Bounds task memory without affecting the results."""

    texts: int = 500
    shingles: int = 200_000

    def for_members(self, members: DataFrame) -> "BlockSize":
        """Return a smaller block size if this one exceeds the average number of members per shuffle partition."""
        rows_per_partition = members.count() // get_shuffle_partitions(
            members.sparkSession
        )
        return replace(
            self, texts=min(self.texts, max(rows_per_partition, _MIN_BLOCK_TEXTS))
        )

    def blocks(self, counted: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the nodes matching ``counted``."""
        total_shingles = F.zeroifnull(F.sum(F.when(counted, F.col("n_shingles"))))
        n_blocks = F.ceil(
            F.greatest(F.count_if(counted) / self.texts, total_shingles / self.shingles)
        )
        return F.least(n_blocks, F.count_if(counted))


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns each row's integer key, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and ``identity``.
    ``component_id`` is the smallest key in the component, and the row with that key is kept. Texts that are null
    or have no words match nothing. Null keys sort last. Identical rows get the same result.
    """
    identity = row_identity(key, text)
    texts = docs.select(
        identity["id"].cast("bigint").alias("id"),
        identity["text_hash"].alias("text_hash"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    sketches = pin(_compute_sketches(texts, similarity))
    nodes = pin(_distinct_texts(sketches))
    components = _cluster_nodes(
        texts.select(F.struct("id", "text_hash").alias("identity"), "text"),
        nodes,
        similarity,
        block,
    )

    labelled = _with_component(nodes.drop("bands"), components)
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("size")
    )
    duplicates = lookup(
        labelled, groups.filter("size > 1"), ["component"], "inner"
    ).select("digest", "keeper", "size")
    canonical_key = F.coalesce("keeper", _canonical_sort_key())
    return lookup(sketches.drop("bands"), duplicates, ["digest"]).select(
        F.col("id").alias(key),
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        canonical_key.eqNullSafe(_canonical_sort_key()).alias("kept"),
        F.struct("id", "text_hash").alias("identity"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, unchanged, from each group found by :func:`find_near_duplicates`."""
    return filter_kept_rows(
        docs,
        find_near_duplicates(docs, similarity, key, text).filter("component_size > 1"),
        key,
        text,
    )


def _canonical_sort_key() -> Column:
    return F.struct(F.isnull("id").alias("unknown"), "id", "text_hash")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``. The join key is not skewed: a node has at most one row per band."""
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_hash, text in rows:
            hashes = similarity.shingle_hashes(text)
            bands = similarity.band_keys(hashes) if len(hashes) else None
            yield key, text_hash, len(hashes), similarity.digest(text), bands

    schema = "id bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return map_rows(texts, sketch_partition, schema)


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct word sequence. Node IDs are nondeterministic, so pin the result before use."""
    grouped = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    aggregates = [
        F.min(_canonical_sort_key()).alias("first"),
        F.count("*").alias("n_rows"),
        F.first("bands").alias("bands"),
    ]
    return grouped.agg(*aggregates).withColumn("node", F.monotonically_increasing_id())


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, block: BlockSize
) -> DataFrame:
    """Return the connected components of the graph of verified edges between nodes."""
    candidates = _find_candidates(nodes)
    members = _assign_pivots(candidates)
    block = block.for_members(members)
    oversized = pin(
        members.groupBy("pivot")
        .agg(block.blocks(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    assigned = pin(
        _with_tile_assignments(
            bloom_prefilter(texts, candidates, ["identity"]),
            lookup(members, oversized, ["pivot"]),
        )
    )
    node_texts = assigned.select("node", "text")
    tiles = assigned.select("node", "text", F.inline("seats"))
    if oversized.isEmpty():
        components = connected_components(_verify(tiles, similarity))
    else:
        pivots = sparse_lookup(
            node_texts.withColumn("pivot", F.col("node")), oversized, ["pivot"], "inner"
        )
        pivot_replicas = repeat_rows(pivots, "blocks", "tile").filter("tile > 0")
        components = connected_components(
            _verify(tiles.unionByName(pivot_replicas), similarity)
        )
        unresolved = _with_component(
            lookup(members.drop("identity"), oversized, ["pivot"], "left_semi"),
            components,
        )
        cross_tiles = pin(
            _cross_component_tiles(
                _prune_unlinkable_members(unresolved, node_texts, similarity),
                components,
                block,
            )
        )
        tile_texts = bloom_prefilter(node_texts, cross_tiles, ["node"]).join(
            cross_tiles.hint("merge"), "node"
        )
        components = merge_components(
            components,
            _verify(tile_texts.withColumn("node", F.col("component")), similarity),
        )
    release(candidates, members, oversized, assigned)
    return components


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return a pinned DataFrame of the nodes that share a bucket, with those ``buckets`` and their total size."""
    node_columns = ["node", "n_shingles", "identity"]
    with_identity = nodes.withColumn(
        "identity", F.struct("first.id", "first.text_hash")
    )
    bands = with_identity.select(*node_columns, F.explode("bands").alias("bucket"))
    bucket_sizes = pin(
        bands.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    aggregates = [
        F.sum("crowd").alias("company"),
        F.collect_list("bucket").alias("buckets"),
    ]
    candidates = pin(
        sparse_lookup(bands, bucket_sizes, ["bucket"], "inner")
        .groupBy(*node_columns)
        .agg(*aggregates)
    )
    release(bucket_sizes)
    return candidates


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Return a pinned DataFrame of each candidate's pivots. Any two nodes that share a bucket share a pivot."""
    bucket_members = candidates.withColumn("bucket", F.explode("buckets"))
    # The original of a group of edited copies falls in the largest bucket of every band.
    pivots = pin(
        bucket_members.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("pivot")
        )
    )
    members = pin(
        lookup(bucket_members, pivots, ["bucket"])
        .select("pivot", "node", "n_shingles", "identity")
        .distinct()
    )
    release(pivots)
    return members


def _with_tile_assignments(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Join each member's ``text`` to its (pivot, tile) pairs, ``seats``. Rows are deduplicated before the shuffle."""
    assignment = F.struct(
        "pivot",
        F.expr(
            "if(node = pivot OR blocks IS NULL, 0, pmod(xxhash64(node), blocks)) AS tile"
        ),
    )
    assignments = members.groupBy("identity").agg(
        F.min("node").alias("node"), F.collect_list(assignment).alias("seats")
    )
    return (
        texts.dropDuplicates(["identity"])
        .join(assignments.hint("merge"), "identity")
        .drop("identity")
    )


def _verify(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the texts within each (pivot, tile) and return edges spanning the same components as all true matches."""

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, nodes, texts = zip(*tile)
            roots = component_labels(similarity.links(texts))
            yield from (
                (node, nodes[root])
                for node, root in zip(nodes, roots)
                if node != nodes[root]
            )

    partitioned = tiles.select("pivot", "tile", "node", "text").repartition(
        "pivot", "tile"
    )
    return map_rows(
        partitioned.sortWithinPartitions("pivot", "tile", "node"),
        verify_partition,
        "node bigint, other bigint",
    )


def _filter_multi_component_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep members of neighbourhoods with multiple components, adding the minimum shingle count as ``smallest``."""
    aggregates = [
        F.expr("min(component) < max(component) AS open"),
        F.min("n_shingles").alias("smallest"),
    ]
    unresolved = members.groupBy("pivot").agg(*aggregates).filter("open").drop("open")
    return lookup(members.drop("smallest"), unresolved, ["pivot"], "inner")


def _prune_unlinkable_members(
    members: DataFrame, node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members that cannot have an edge to another component of their neighbourhood.

    If ``shared`` of a node's shingles occur in other components, its intersection with any node there is at most
    ``shared``, and their union contains the node's own set and all but at most ``shared`` of the other's.
    """

    def hash_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, similarity.shingle_hashes(text).astype(np.int64)

    members = pin(_filter_multi_component_neighbourhoods(members))
    shingle_sets = map_rows(
        bloom_prefilter(node_texts, members, ["node"]),
        hash_shingles,
        "node bigint, shingle array<bigint>",
    )
    hashed = pin(
        shingle_sets.join(
            members.select("pivot", "node", "component").hint("merge"), "node"
        )
    )
    shingles = hashed.withColumn("shingle", F.explode("shingle"))
    shingle_flags = shingles.groupBy("pivot", "shingle").agg(
        F.expr("min(component) < max(component) AS bridges")
    )
    shared_shingles = lookup(
        shingles,
        shingle_flags.filter("bridges").drop("bridges"),
        ["pivot", "shingle"],
        "left_semi",
    )
    overlaps = members.join(
        shared_shingles.groupBy("pivot", "node").agg(F.count("*").alias("shared")),
        ["pivot", "node"],
    )
    candidates = pin(
        overlaps.filter(f"100 * shared >= {similarity.percent} * n_shingles")
    )
    release(members, hashed)
    min_union_size = "n_shingles + greatest(smallest - shared, 0)"
    return _filter_multi_component_neighbourhoods(candidates).filter(
        f"100 * shared >= {similarity.percent} * ({min_union_size})"
    )


def _cross_component_tiles(
    members: DataFrame, components: DataFrame, block: BlockSize
) -> DataFrame:
    """Build two-block tiles that pair each member outside its pivot's component with every other member.

    Blocks of those ``loose`` members are numbered first. Two blocks of the pivot's component are never paired.
    """
    pivot_components = components.toDF("pivot", "home")
    members = pin(
        lookup(members, pivot_components, ["pivot"]).withColumn(
            "loose", F.expr("component != coalesce(home, pivot)")
        )
    )
    outside_blocks = block.blocks(F.col("loose"))
    inside_blocks = block.blocks(~F.col("loose"))
    block_counts = members.groupBy("pivot").agg(
        outside_blocks.alias("n_loose"),
        (outside_blocks + inside_blocks).alias("n_blocks"),
    )
    block_expr = "if(loose, pmod(xxhash64(node), n_loose), n_loose + pmod(xxhash64(node), n_blocks - n_loose)) AS own"
    partner_expr = "explode(sequence(0, if(loose, n_blocks, n_loose) - 1)) AS partner"
    paired = lookup(
        members, block_counts.filter("n_loose > 0"), ["pivot"], "inner"
    ).selectExpr("*", block_expr, partner_expr)
    tile_expr = "least(own, partner) * n_blocks + greatest(own, partner) AS tile"
    return paired.selectExpr("pivot", "node", "component", tile_expr)
