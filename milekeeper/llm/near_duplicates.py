"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two texts are candidates if they share an LSH bucket. Every candidate pair is either verified or
safely pruned, without ever expanding a bucket into all of its pairs:

1. Exact duplicates are collapsed into a single *node*.
2. Nodes are partitioned into size-bounded *blocks* by their largest bucket. Each node is compared
   with the rest of its block and with a few pivots from the block's buckets. This merges a group
   of near-duplicates of any size in linear time.
3. Only buckets that still span multiple clusters remain. Nodes with too little shingle overlap
   with all other clusters combined (e.g. only shared boilerplate) are pruned. The rest are
   compared with the other blocks in their buckets, one size-bounded *tile* at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    row_number,
    struct,
)

from milekeeper.llm import probminhash
from milekeeper.llm.corpus import stage_for_join, texts, workspace
from milekeeper.llm.words import slice_text_batches
from milekeeper.operators.graph import connected_components
from milekeeper.sources.scratch import stage

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_TOLERANCE = 1e-9

# Added to each text's byte size when sizing blocks, which also caps the number of texts per block.
_TEXT_OVERHEAD_BYTES = 2048
_PIVOTS_PER_BLOCK = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, banding misses 6 in 100,000 pairs at the threshold and 3 in 10 million at
    0.85. Verification is exact, so no pair below the threshold is matched.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Cluster documents that are near-duplicates, either directly or transitively.

    Returns `doc_id`, `class_id` (the smallest id in the cluster) and `is_duplicate` (true for every
    other member). Each task compares two sets of texts of about `block_bytes` each.

    The document rules of `corpus` apply. Texts are compared in full. Texts shorter than a shingle
    match only if their words are equal, so all null, empty and blank texts form one cluster. The
    threshold is inclusive. Empty input returns an empty DataFrame.
    """
    with workspace(docs.sparkSession) as stage_result:
        docs = texts(docs)
        sketches = stage(_compute_sketches(docs, config))
        canonical_ids = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        sketches = sketches.join(
            stage_for_join(canonical_ids.filter("copies > 1")), "digest", "left"
        )
        sketches = sketches.withColumn("node", coalesce("node", "doc_id"))

        members = stage(_find_bucket_members(sketches.filter("doc_id = node")))
        nodes = stage(_assign_blocks(members, docs, block_bytes))
        edges = _verify_candidates(_build_pivot_tiles(members, nodes), config)
        clusters = stage_for_join(
            _merge_clusters(nodes.selectExpr("node", "block", "node AS class"), edges)
        )

        members = stage(_filter_multi_cluster_buckets(members.join(clusters, "node")))
        if not members.isEmpty():
            nodes = nodes.drop("block").join(clusters, "node")
            nodes = nodes.join(
                stage_for_join(members.select("node")), "node", "left_semi"
            )
            candidates = stage_for_join(_filter_by_shingle_overlap(nodes, config))
            members = stage(
                _filter_multi_cluster_buckets(members.join(candidates, "node"))
            )
            if not members.isEmpty():
                tiles = _build_cross_block_tiles(
                    members, nodes.join(candidates, "node"), block_bytes
                )
                clusters = stage(
                    _merge_clusters(clusters, _verify_candidates(tiles, config))
                )

        cluster_ids = stage_for_join(
            clusters.groupBy("class").agg(F.min("node").alias("class_id"))
        )
        assignments = stage_for_join(
            clusters.join(cluster_ids, "class").select("node", "class_id")
        )
        return stage_result(
            sketches.join(assignments, "node", "left")
            .selectExpr("doc_id", "coalesce(class_id, node) AS class_id")
            .withColumn("is_duplicate", expr("doc_id <> class_id"))
        )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's SHA-256 `digest`, `load` (bytes plus overhead) and LSH `buckets`."""

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**18):
            shingles = probminhash.compute_weighted_shingles(
                batch["text"], config.shingle_words
            )
            signatures = probminhash.compute_signatures(
                shingles, config.bands * config.band_registers
            )
            buckets = probminhash.hash_bands(signatures, config.bands).ravel()
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * config.bands, buckets
            )
            yield batch.drop_columns("text").append_column("buckets", bucket_lists)

    hashed_docs = docs.selectExpr(
        "*",
        "unhex(sha2(text, 256)) AS digest",
        f"octet_length(text) + {_TEXT_OVERHEAD_BYTES}L AS load",
    )
    return hashed_docs.mapInArrow(
        compute_buckets, "doc_id long, digest binary, load long, buckets array<long>"
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-node `bucket`, with its size (`crowd`) and `pivot` node."""
    members = sketches.selectExpr("node", "load", "explode(buckets) AS bucket")
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("node").alias("pivot")
    )
    return members.join(stage_for_join(bucket_stats.filter("crowd > 1")), "bucket")


def _assign_blocks(members: DataFrame, docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each candidate `node` a `block` by its largest bucket, keeping `load` and `text`."""
    largest_bucket = F.max(struct("crowd", "bucket"))["bucket"].alias("home")
    node_buckets = stage(members.groupBy("node", "load").agg(largest_bucket))
    blocks = _split_groups_by_load(node_buckets, "home", block_bytes).selectExpr(
        "node", "xxhash64(home, part) AS block", "load"
    )
    return docs.withColumnRenamed("doc_id", "node").join(stage_for_join(blocks), "node")


def _split_groups_by_load(
    nodes: DataFrame, group_col: str, target_bytes: int
) -> DataFrame:
    """Add a `part` column that hash-partitions each group into parts of about `target_bytes`."""
    part_counts = nodes.groupBy(group_col).agg(
        ceil(F.sum("load") / target_bytes).alias("parts")
    )
    nodes = nodes.join(
        stage_for_join(part_counts.filter("parts > 1")), group_col, "left"
    )
    return nodes.withColumn("part", expr("pmod(xxhash64(node), coalesce(parts, 1))"))


def _build_pivot_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one tile per block from its nodes and the pivots of its largest buckets."""
    bucket_size_window = Window.partitionBy("tile").orderBy(desc("crowd"), "node")
    pivots = (
        members.join(nodes.selectExpr("node", "block AS tile"), "node")
        .groupBy("tile", col("pivot").alias("node"))
        .agg(F.max("crowd").alias("crowd"))
        .withColumn("place", row_number().over(bucket_size_window))
        .filter(col("place") <= _PIVOTS_PER_BLOCK)
    )
    external_pivots = pivots.join(nodes, "node").filter("tile <> block")
    return nodes.selectExpr(
        "block AS tile", "false AS visits", "node AS class", "text"
    ).union(external_pivots.selectExpr("tile", "true", "node", "text"))


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets. `strays` flags those outside the largest cluster."""
    members = members.select("bucket", "node", "block", "class")
    largest_cluster = F.max(struct("count", "class"))["class"].alias("largest")
    multi_cluster_buckets = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(largest_cluster, count("*").alias("classes"))
        .filter("classes > 1")
    )
    return members.join(stage_for_join(multi_cluster_buckets), "bucket").select(
        *members.columns, expr("class <> largest AS strays")
    )


def _filter_by_shingle_overlap(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep nodes whose total weight on shingles shared with other clusters meets the threshold.

    That weight is an upper bound on the node's similarity to any node in another cluster.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = probminhash.compute_weighted_shingles(
                batch["text"], config.shingle_words
            )
            entries = pa.StructArray.from_arrays(
                [shingles.keys.view(np.int64), shingles.weights], ["shingle", "weight"]
            )
            shingle_lists = pa.ListArray.from_arrays(shingles.offsets, entries)
            yield batch.drop_columns("text").append_column("shingles", shingle_lists)

    schema = (
        "node long, class long, shingles array<struct<shingle: long, weight: double>>"
    )
    shingles = nodes.select("node", "class", "text").mapInArrow(
        extract_shingles, schema
    )
    shingles = shingles.selectExpr("node", "class", "inline(shingles)")
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(class) <> max(class) AS crosses")
    )
    shared_shingles = stage_for_join(shingle_flags.filter("crosses").select("shingle"))
    overlaps = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(F.sum("weight").alias("share"))
    )
    return overlaps.filter(col("share") >= config.threshold - _TOLERANCE).select("node")


def _build_cross_block_tiles(
    members: DataFrame, nodes: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that pair each node flagged `strays` with every other block in its buckets."""
    minority_members = members.filter("strays")
    block_pairs = (
        minority_members.select("bucket", "block")
        .distinct()
        .join(members.selectExpr("bucket", "block AS host").distinct(), "bucket")
        .filter("block <> host")
        .select("block", "host")
        .distinct()
    )
    probes = (
        nodes.select("node", "block", "load")
        .join(minority_members, "node", "left_semi")
        .join(block_pairs, "block")
    )
    probes = stage(
        _split_groups_by_load(stage(probes), "host", block_bytes).selectExpr(
            "node", "host", "xxhash64(host, part) AS tile"
        )
    )
    block_nodes = nodes.join(
        probes.selectExpr("host AS block", "tile").distinct(), "block"
    )
    return block_nodes.selectExpr("tile", "false AS visits", "class", "text").union(
        nodes.join(probes, "node").selectExpr("tile", "true", "class", "text")
    )


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify pairs in each tile and return edges from matched clusters to their representative."""
    threshold = config.threshold - _TOLERANCE

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("visits")
        num_block_nodes = len(tile) - tile["visits"].to_numpy().sum()
        shingles = probminhash.compute_weighted_shingles(
            tile["text"].combine_chunks(), config.shingle_words
        )
        clusters = tile["class"].to_numpy().copy()
        bounds = probminhash.similarity_bounds(shingles, num_block_nodes)
        for text_idx, is_candidate in enumerate(bounds >= threshold):
            while (
                is_candidate := is_candidate
                & (clusters[:num_block_nodes] != clusters[text_idx])
            ).any():
                candidate_idx = is_candidate.argmax()
                is_candidate[candidate_idx] = False
                if (
                    probminhash.probability_jaccard(shingles, text_idx, candidate_idx)
                    >= threshold
                ):
                    clusters[clusters == clusters[text_idx]] = clusters[candidate_idx]
        edges = pa.table({"source": tile["class"], "target": clusters})
        return edges.filter(clusters != tile["class"].to_numpy())

    return tiles.groupBy("tile").applyInArrow(verify_tile, "source long, target long")


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel `class` so that clusters in the same connected component share one label."""
    components = connected_components(edges).toDF("class", "component")
    merged = clusters.join(components, "class", "left")
    return merged.withColumn("class", coalesce("component", "class")).drop("component")
