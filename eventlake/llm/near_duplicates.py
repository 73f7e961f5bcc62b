"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

1. Sketch every text and collapse exact duplicates into one node.
2. Bucket nodes whose registers match across an entire band.
3. Compare each node only with its bucket's leader: estimate similarity from the sketches, then verify
   it on the full shingle sets. This connects a duplicate group of any size in linear work.
4. Resolve buckets that still span multiple clusters with ``exact_links``.

Buckets are never capped, collected into a single task or expanded into all pairs.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm import arrays, set_sketch
from eventlake.llm.blocks import (
    Fields,
    join_null_safe,
    join_skewed_aggregate,
    sanitise_text,
    with_computed_fields,
)
from eventlake.llm.exact_links import (
    TILE_SHINGLES,
    aggregate_multi_cluster_keys,
    find_cross_cluster_edges,
    meets_jaccard_threshold,
    set_size,
)
from eventlake.llm.words import Words
from eventlake.operators.components import find_connected_components
from eventlake.session import broadcast_if_small, materialise
from eventlake.storage import unique_name


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 3e-6,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle Jaccard similarity is at least ``threshold``.

    Texts are ASCII-lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a
    single shingle. The band count limits the false negative rate to ``miss_rate`` for pairs exactly
    at the threshold; it is far lower for more similar pairs. Every link is verified on the full sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id), ``kept``
    (whether the row has that id) and the text's ``digest`` for every row.

    Null or blank texts have no shingles and never match. Long texts are never truncated. Rows that
    share an id are each clustered by their own text, so duplicate rows get identical results. Rows
    with null ids match as usual, but ``component_id`` is null only if the cluster has no other id.
    Empty input gives empty output. Other input columns are dropped.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("threshold must be at least 0.5 and below 1")
    min_similarity = Fraction(str(threshold)).limit_denominator(10_000)
    n_bands, band_size = _choose_lsh_bands(threshold, miss_rate)
    texts = documents.select(
        "doc_id", sanitise_text().alias("text"), _text_digest().alias("digest")
    )
    sketch_texts = partial(
        _compute_sketches, width=shingle_words, size=n_bands * band_size
    )
    sketches = with_computed_fields(
        texts, [F.col("text")], sketch_texts, "n_shingles long, registers binary"
    )
    sketches = materialise(sketches.drop("text"))
    by_text = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    nodes = by_text.agg(F.min("doc_id").alias("doc_id"))
    nodes = materialise(nodes.withColumn("node", F.monotonically_increasing_id()))

    leader_pairs = _pair_with_bucket_leaders(nodes, n_bands, band_size)
    shingle_sets = _build_shingle_sets(texts, nodes, leader_pairs, shingle_words)
    candidates = _find_candidate_pairs(
        leader_pairs, nodes, threshold, n_bands * band_size
    )
    initial_roots = find_connected_components(
        _verify_pairs(candidates, shingle_sets, min_similarity)
    )
    unresolved = _find_unresolved_nodes(leader_pairs, initial_roots)
    merged_roots = find_connected_components(
        find_cross_cluster_edges(
            unresolved, shingle_sets, min_similarity, tile_shingles
        )
    )

    clusters = _with_root(
        nodes.select("digest", "doc_id", "node"), initial_roots, "node", "class"
    )
    clusters = materialise(_with_root(clusters, merged_roots, "class", "class"))
    cluster_ids = clusters.groupBy("class").agg(F.min("doc_id").alias("least_id"))
    assignments = sketches.join(
        join_skewed_aggregate(clusters.drop("doc_id"), cluster_ids, "class"),
        "digest",
        "left",
    )
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least_id, doc_id) AS component_id",
        "doc_id <=> coalesce(least_id, doc_id) AS kept",
        "digest",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    digest_col = f"digest_{unique_name()}"
    join_keys = ["doc_id", digest_col]
    clusters = cluster_near_duplicates(documents, **options).withColumnRenamed(
        "digest", digest_col
    )
    key_counts = clusters.groupBy(*join_keys, "kept").count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    hashed_docs = documents.withColumn(digest_col, _text_digest())
    unique_docs = join_null_safe(hashed_docs, duplicate_keys, join_keys, "left_anti")
    exact_duplicates = join_null_safe(
        hashed_docs, duplicate_keys.filter("kept"), join_keys, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(join_keys)).drop(
        digest_col
    )


def _choose_lsh_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the band count and size, targeting a 1/4 per-band collision rate at the threshold.

    Bands have at least six registers, since smaller ones would let unrelated texts collide by chance.
    """
    band_size = min(max(int(math.log(1 / 4, threshold)), 6), 8)
    return math.ceil(math.log(miss_rate, 1 - threshold**band_size)), band_size


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitise_text(), 256), 1, 32))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = Words(texts, lower=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    hashes = arrays.span_hashes(words.hashes, starts, ends)
    hash_sets = [
        arrays.distinct(hashes[a:b])
        for a, b in pairwise(arrays.lengths_to_offsets(counts).tolist())
    ]
    return np.concatenate(hash_sets), arrays.lengths_to_offsets(
        np.array([len(hash_set) for hash_set in hash_sets])
    )


def _compute_sketches(texts: pa.Array, width: int, size: int) -> Fields:
    shingles, offsets = _hash_shingles(texts, width)
    registers = set_sketch.compute_sketches(shingles, offsets, size).ravel()
    packed = arrays.to_string_array(
        registers, np.arange(len(offsets)) * size, binary=True
    )
    return {"n_shingles": np.diff(offsets), "registers": packed}


def _pair_with_bucket_leaders(
    nodes: DataFrame, n_bands: int, band_size: int
) -> DataFrame:
    """Pair the ``leader`` of each ``bucket`` with every other ``node`` in that bucket.

    The leader is the node with the largest total size across its shared buckets. In a group of edited
    copies, this is the one closest to the original, so it matches the most other nodes.
    """
    bands = [
        F.substring("registers", 1 + i * band_size, band_size) for i in range(n_bands)
    ]
    bucket_keys = F.array(*(F.xxhash64(F.lit(i), band) for i, band in enumerate(bands)))
    node_buckets = nodes.select("node", F.explode(bucket_keys).alias("bucket"))
    members = join_skewed_aggregate(
        node_buckets,
        node_buckets.groupBy("bucket").count().filter("count > 1"),
        "bucket",
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialise(members.select("bucket", "node", total_bucket_size))
    leaders = members.groupBy("bucket").agg(
        F.expr("max_by(node, (company, node)) AS leader")
    )
    leader_pairs = join_skewed_aggregate(members.drop("company"), leaders, "bucket")
    return materialise(leader_pairs.filter("node != leader"))


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, leader_pairs: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` only for nodes that share a bucket with another node."""

    def compute_shingles(batch: pa.Array) -> Fields:
        shingles, offsets = _hash_shingles(batch, width)
        return {"shingles": arrays.to_list_array(shingles.view(np.int64), offsets)}

    paired_nodes = leader_pairs.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    node_lookup = broadcast_if_small(
        nodes.join(paired_nodes, "node").select("node", "doc_id", "digest")
    )
    node_texts = join_null_safe(
        texts, node_lookup, ["doc_id", "digest"], "inner"
    ).select("node", "text")
    shingled = with_computed_fields(
        node_texts.distinct(), [F.col("text")], compute_shingles, "shingles array<long>"
    )
    return materialise(shingled.drop("text"))


def _join_pair_columns(
    pairs: DataFrame, node_lookup: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` for nodes ``a`` and ``b``, prefixed with ``a_`` and ``b_``."""
    for side in "ab":
        prefixed_cols = [F.col(name).alias(f"{side}_{name}") for name in columns]
        pairs = pairs.join(
            node_lookup.select(F.col("node").alias(side), *prefixed_cols), side
        )
    return pairs


def _find_candidate_pairs(
    leader_pairs: DataFrame, nodes: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Prune node-leader pairs whose estimated similarity is over six standard errors below ``threshold``."""

    def estimate_jaccard(
        left: pa.Array, right: pa.Array, *set_sizes: pa.Array
    ) -> Fields:
        sketches = [
            arrays.get_string_buffers(side)[0].reshape(-1, size)
            for side in (left, right)
        ]
        counts = [side.to_numpy() for side in set_sizes]
        return {"estimate": set_sketch.estimate_similarity(*sketches, *counts)}

    pairs = leader_pairs.selectExpr("node AS a", "leader AS b").distinct()
    pairs = _join_pair_columns(pairs, nodes, "registers", "n_shingles")
    input_cols = [
        F.col(f"{side}_{name}") for name in ("registers", "n_shingles") for side in "ab"
    ]
    margin = 6 * math.sqrt(threshold * (1 - threshold) / size) + 4 / size
    scored_pairs = with_computed_fields(
        pairs, input_cols, estimate_jaccard, "estimate double"
    )
    return scored_pairs.filter(F.col("estimate") >= threshold - margin).select("a", "b")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    overlap = set_size(F.array_intersect("a_shingles", "b_shingles"))
    is_match = meets_jaccard_threshold(
        overlap, set_size("a_shingles"), set_size("b_shingles"), min_similarity
    )
    return (
        _join_pair_columns(pairs, shingle_sets, "shingles")
        .filter(is_match)
        .select("a", "b")
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("root", node_col)).drop("root")


def _find_unresolved_nodes(leader_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``class`` for buckets whose non-leader nodes span multiple clusters.

    Buckets whose leaders share a cluster get the same ``home`` key, to avoid resolving them once per band.
    """
    clustered = _with_root(leader_pairs, roots, "node", "class")
    unresolved = join_skewed_aggregate(
        clustered, aggregate_multi_cluster_keys(clustered, "bucket"), "bucket"
    )
    with_leader_cluster = _with_root(unresolved, roots, "leader", "home")
    return materialise(with_leader_cluster.select("home", "node", "class").distinct())
