"""Exact set-similarity join that links clusters without comparing all pairs in a group.

The ``class`` column holds a node's cluster, and ``home`` identifies a group by its leader cluster.
Nodes in the group that belong to other clusters are called guests.

1. Prune nodes that share too few shingles with other clusters to match any of them.
2. Split large groups by prefix filtering, so a node is compared only with nodes that share one of
   its rarest shingles. The ``crowd`` column identifies these candidate groups.
3. Compare each guest with one tile of the leader cluster. When there are many duplicates, this
   matches most guests.
4. Compare only the remaining guests with their entire candidate group, in tiles of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import join_skewed_aggregate
from eventlake.session import materialise

TILE_SHINGLES = 1 << 18
# Per-node overhead added to the shingle count, so the number of nodes per tile is bounded too.
_NODE_WEIGHT = 256
_COLUMNS_PER_PRODUCT = 4096


def find_cross_cluster_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all clusters with similar nodes in the same group.

    Nodes are similar if their Jaccard similarity is at least ``threshold``. ``members`` has the
    columns ``home``, ``node`` and ``class``; ``shingle_sets`` has each node's ``shingles``.
    """
    groups = _assign_candidate_groups(
        _find_candidate_nodes(members, shingle_sets, threshold),
        threshold,
        tile_shingles,
    )
    first_pass_nodes = _assign_tiles(groups).filter("own_tiles > 0 AND tile >= -1")
    other_tiles_sql = "if(tile < 0, sequence(0, guest_tiles - 1), array(-1))"
    leader_edges = materialise(
        _compare_tiles(
            first_pass_nodes, other_tiles_sql, shingle_sets, threshold
        ).distinct()
    )

    merged_clusters = leader_edges.selectExpr(
        "a AS home", "b AS class", "true AS adopted"
    )
    groups = groups.join(merged_clusters, ["home", "class"], "left")
    groups = materialise(groups.withColumn("class", F.expr("if(adopted, home, class)")))
    other_tiles_sql = "sequence(if(tile < 0, 0, -own_tiles), guest_tiles - 1)"
    return leader_edges.union(
        _compare_tiles(_assign_tiles(groups), other_tiles_sql, shingle_sets, threshold)
    )


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= (size + other_size) * threshold.numerator
    )


def set_size(shingles: Column | str) -> Column:
    return F.size(shingles).cast("long")


def _find_candidate_nodes(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the unresolved nodes that share enough shingles with other clusters to match one.

    This prunes the many documents that share only a passage or a template. Adds each node's set
    ``size``, its ``shared`` shingle count, and the ``rarest`` shingles needed for prefix filtering.
    """
    node_sets = shingle_sets.join(members.select("node", "class").distinct(), "node")
    node_sets = node_sets.withColumn("size", set_size("shingles"))
    postings = node_sets.select(
        "node", "class", "size", F.explode("shingles").alias("shingle")
    )
    shingle_counts = aggregate_multi_cluster_keys(
        postings, "shingle", F.count("*").alias("holders")
    )
    by_node = join_skewed_aggregate(postings, shingle_counts, "shingle").groupBy(
        "node", "size"
    )
    node_stats = by_node.agg(
        F.count("*").alias("shared"),
        F.expr("sort_array(collect_list((holders, shingle))).shingle AS rarest"),
    )
    min_overlap_sql = f"ceil(size * {threshold.numerator} / {threshold.denominator})"
    return materialise(members.join(_with_prefix(node_stats, min_overlap_sql), "node"))


def aggregate_multi_cluster_keys(
    df: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    aggregated_df = df.groupBy(key).agg(
        F.expr("min(class) != max(class) AS mixed"), *aggregations
    )
    return aggregated_df.filter("mixed").drop("mixed")


def _with_prefix(nodes: DataFrame, min_overlap_sql: str) -> DataFrame:
    """Drop nodes below the minimum overlap and trim ``rarest`` to the prefix any match must intersect."""
    prefix = F.expr(f"slice(rarest, 1, int(shared - {min_overlap_sql} + 1))")
    return nodes.filter(f"shared >= {min_overlap_sql}").withColumn("rarest", prefix)


def _assign_candidate_groups(
    candidates: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Assign nodes to candidate groups so that every matching pair shares one.

    A ``home`` group that fits in one tile becomes a single candidate group. A larger one gets a
    candidate group per prefix shingle (Chaudhuri, Ganti and Kaushik, 2006), and groups with identical
    members are deduplicated. Adds ``load``, the fraction of a tile that each node occupies.
    """
    load = F.least((F.col("size") + _NODE_WEIGHT) / tile_shingles, F.lit(1.0))
    nodes = candidates.withColumn("load", load)
    aggregations = F.min("size").alias("smallest"), (F.sum("load") <= 1).alias("fits")
    nodes = join_skewed_aggregate(
        nodes, aggregate_multi_cluster_keys(nodes, "home", *aggregations), "home"
    )
    min_overlap_sql = f"ceil((size + smallest) * {threshold.numerator} / {threshold.numerator + threshold.denominator})"
    keys_sql = "explode(transform(if(fits, array(0L), rarest), shingle -> xxhash64(home, shingle)))"
    entries = _with_prefix(nodes, min_overlap_sql).selectExpr(
        "home", "node", "class", "load", f"{keys_sql} key"
    )
    groups = aggregate_multi_cluster_keys(
        entries, "key", F.expr("bit_xor(xxhash64(home, node)) AS crowd")
    )
    return materialise(
        join_skewed_aggregate(entries, groups, "key").drop("key").distinct()
    )


def _assign_tiles(groups: DataFrame) -> DataFrame:
    """Assign a ``tile`` in groups with guests: 0 and up for guests, -1 and down for the leader cluster."""
    tile_counts = groups.groupBy("crowd").agg(
        F.expr("ceil(sum(if(class != home, load, 0))) AS guest_tiles"),
        F.expr("ceil(sum(if(class = home, load, 0))) AS own_tiles"),
    )
    tile_sql = "if(class = home, -1 - pmod(hash(node), own_tiles), pmod(hash(node), guest_tiles))"
    nodes = join_skewed_aggregate(
        groups, tile_counts.filter("guest_tiles > 0"), "crowd"
    )
    return nodes.withColumn("tile", F.expr(tile_sql))


def _compare_tiles(
    tiled_df: DataFrame,
    other_tiles_sql: str,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Find edges between each tile and those in ``other_tiles_sql``. A leader cluster is always ``a``."""

    def compare_tile_pair(nodes: pa.Table) -> pa.Table:
        tile_ids = nodes["tile"].to_numpy()
        left, right = (
            nodes.filter(tile_ids == nodes[side].to_numpy()) for side in ("low", "high")
        )
        overlaps, left_sizes, right_sizes = _compute_intersection_sizes(
            left["shingles"], right["shingles"]
        )
        rows, columns = np.nonzero(
            meets_jaccard_threshold(
                overlaps, left_sizes[:, None], right_sizes, threshold
            )
        )
        a = left["class"].to_numpy()[rows]
        b = right["class"].to_numpy()[columns]
        if tile_ids.min() >= 0:
            return _build_spanning_forest(a, b)
        matched_clusters, first_indices = np.unique(b, return_index=True)
        return pa.table({"a": a[first_indices], "b": matched_clusters})

    replicated_df = tiled_df.join(shingle_sets, "node").withColumn(
        "other", F.expr(f"explode({other_tiles_sql})")
    )
    pair_exprs = "least(tile, other) AS low", "greatest(tile, other) AS high"
    replicated_df = replicated_df.selectExpr(
        "crowd", *pair_exprs, "tile", "class", "shingles"
    )
    return replicated_df.groupBy("crowd", "low", "high").applyInArrow(
        compare_tile_pair, "a long, b long"
    )


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, ...]:
    """Return pairwise intersection sizes (an incidence matrix product) and each side's set sizes."""
    sides = [side.combine_chunks() for side in (left, right)]
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in sides]
    shingles = [side.flatten().to_numpy() for side in sides]
    row_indices = [
        arrays.offsets_to_row_indices(arrays.lengths_to_offsets(counts))
        for counts in sizes
    ]
    common_shingles = np.intersect1d(
        *map(arrays.distinct, shingles), assume_unique=True
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _COLUMNS_PER_PRODUCT):
        columns = common_shingles[start : start + _COLUMNS_PER_PRODUCT]
        matrices = [np.zeros((len(side), len(columns)), np.float32) for side in sides]
        for matrix, values, rows in zip(matrices, shingles, row_indices):
            in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
            positions = np.searchsorted(columns, values[in_range])
            is_present = columns[positions] == values[in_range]
            matrix[rows[in_range[is_present]], positions[is_present]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps, *sizes


def _build_spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Reduce the edges to at most one per cluster while preserving the connected components."""
    clusters, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    neighbours = np.roll(endpoints, len(a))
    roots = np.arange(len(clusters))
    while (roots[endpoints] != roots[neighbours]).any():
        np.minimum.at(roots, endpoints, roots[neighbours])
        roots = roots[roots]
    return pa.table({"a": clusters, "b": clusters[roots]})
