"""Cluster similar sets from candidate buckets without enumerating every pair in a bucket.

Two sets are joined by an edge if they share a bucket and their Jaccard similarity meets the
threshold. The clusters are exactly the connected components of that graph, but an edge is verified
only if it could join two sets that are not yet known to be connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    max_by,
    size,
    struct,
    when,
)

from tonegrove.llm.components import connected_components
from tonegrove.llm.scratch import ScratchSpace
from tonegrove.llm.set_filters import JaccardThreshold
from tonegrove.llm.texts import counts_to_offsets, concat_ranges
from tonegrove.skew import number_rows

# Minimum bucket size at which it pays to prune sets that only have a passage in common.
HOT_BUCKET_THRESHOLD = 64

# Per-block limits on the number of sets and on their total number of shingles.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 20


def group_similar_sets(
    sets: DataFrame,
    postings: DataFrame,
    jaccard: JaccardThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each clustered `set_id` with the minimum `place` in its cluster as `first`.

    Both inputs must be materialized. `sets` has `set_id`, `place`, `size` and `shingles`;
    `postings` has `set_id`, `bucket` and `n_holders`, an upper bound on the bucket's size.
    """
    postings = _prune_hot_buckets(sets, postings, jaccard)
    labelled = scratch.table(_label_by_leader(sets, postings, jaccard, scratch))
    edges = labelled.filter("label != set_id").select("set_id", "label")
    edges = edges.union(_find_remaining_links(sets, labelled, jaccard, scratch))
    members = connected_components(edges, scratch).withColumnRenamed("node", "set_id")
    earliest = (
        members.join(sets, "set_id")
        .groupBy("component")
        .agg(F.min("place").alias("first"))
    )
    return members.join(scratch.table(earliest), "component").select("set_id", "first")


def _prune_hot_buckets(
    sets: DataFrame, postings: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Drop sets from hot buckets if they have too many unique shingles to match any set there."""
    is_hot = col("n_holders") >= HOT_BUCKET_THRESHOLD
    hot_sets = sets.join(postings.filter(is_hot), "set_id", "left_semi")
    shingles = hot_sets.select("set_id", "size", explode("shingles").alias("shingle"))
    set_columns = F.min("set_id").alias("stranger"), F.min("size").alias("size")
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("n"), *set_columns)
        .filter("n = 1")
    )
    n_shared = col("size") - col("count")
    prunable = unique_shingles.groupBy("stranger", "size").count()
    prunable = prunable.filter(n_shared < jaccard.least_overlap(col("size")))
    return postings.join(prunable, is_hot & expr("set_id = stranger"), "left_anti")


def _label_by_leader(
    sets: DataFrame,
    postings: DataFrame,
    jaccard: JaccardThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each set with its `leader`, the member of its `buckets` with the most collisions.

    A set's `label` is the leader's id if the two are similar, and its own id otherwise. This
    resolves most of a near-duplicate cluster of any size with one comparison per member.
    """
    n_collisions = F.sum("n_holders").over(Window.partitionBy("set_id"))
    scored = scratch.table(
        postings.select("set_id", "bucket", n_collisions.alias("company"))
    )
    leaders = scored.groupBy("bucket").agg(
        F.max(struct("company", "set_id")).alias("leader"), count("*").alias("n")
    )
    assigned = scored.join(scratch.table(leaders.filter("n > 1")), "bucket").groupBy(
        "set_id"
    )
    assigned = assigned.agg(
        F.max("leader")["set_id"].alias("leader"),
        collect_set("bucket").alias("buckets"),
    )

    contents = sets.select("set_id", "size", "shingles")
    pairs = assigned.join(contents, "set_id").join(
        contents.toDF("leader", "its_size", "its"), "leader"
    )
    overlap = size(array_intersect("shingles", "its")).cast("bigint")
    is_similar = jaccard.accepts(overlap, col("size"), col("its_size"))
    label = when(expr("leader != set_id") & is_similar, col("leader")).otherwise(
        col("set_id")
    )
    return pairs.select("set_id", "size", "leader", "buckets", label.alias("label"))


def _find_remaining_links(
    sets: DataFrame,
    labelled: DataFrame,
    jaccard: JaccardThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the edges between labels in buckets that still contain more than one label.

    The sets in those buckets are ordered by leader and packed into blocks. A tile is a pair of
    blocks and receives the sets from each that have a candidate in the other. Sets with a bucket's
    most frequent label are not candidates for one another; the rest are flagged `is_outsider`.
    """
    postings = labelled.withColumn("bucket", explode("buckets"))
    label_counts = postings.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = label_counts.agg(
        max_by("label", "count").alias("commonest"), count("*").alias("n")
    )
    entry = struct("bucket", expr("label != commonest").alias("is_outsider"))
    unresolved = postings.join(scratch.table(bucket_stats.filter("n > 1")), "bucket")
    unresolved = unresolved.groupBy("set_id", "size", "leader", "label")
    blocked_sets = scratch.table(
        _assign_blocks(unresolved.agg(collect_list(entry).alias("entries")))
    )

    contents = blocked_sets.join(sets.select("set_id", "shingles"), "set_id")
    contents = contents.selectExpr(
        "set_id", "label", "block", "entries.bucket AS buckets", "shingles"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, jaccard)

    tiles = _assign_tiles(blocked_sets).join(contents, "set_id").groupBy("low", "high")
    return tiles.applyInArrow(find_tile_edges, "one bigint, other bigint")


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign each set a `block` in leader order, with fewer sets per block for larger sets."""
    size_bits = ceil(log2(greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS)))).cast(
        "int"
    )
    numbered = number_rows(sets, [], ["leader", "set_id"]).withColumn("bits", size_bits)
    capacity = f"greatest(shiftright({BLOCK_SHINGLES}, bits), 1)"
    block = f"shiftleft(bigint(bits), 48) + pos DIV {capacity} AS block"
    return numbered.selectExpr(*sets.columns, block)


def _assign_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Return each `set_id` with the `low` and `high` block of every tile where it has a candidate.

    Within a bucket, a set flagged `is_outsider` is paired with every block, and other sets only
    with blocks that contain a flagged set. Near-duplicates share many buckets and fall in adjacent
    blocks, so blocks are joined and merged 64 at a time as bitmasks.
    """
    entries = blocked_sets.select("set_id", "block", inline("entries"))
    join_flags = explode(array_distinct(array(lit(True), ~col("is_outsider"))))
    block_masks = (
        entries.withColumn("is_outsider", join_flags)
        .groupBy("bucket", "is_outsider", expr("block - block % 64 AS base"))
        .agg(expr("bit_or(shiftleft(1L, int(block % 64))) AS mask"))
    )
    return (
        entries.join(block_masks, ["bucket", "is_outsider"])
        .groupBy("set_id", "block", "base")
        .agg(bit_or("mask").alias("mask"))
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), n -> bit_get(mask, n) = 1)) AS n"
        )
        .selectExpr(
            "set_id",
            "least(block, base + n) AS low",
            "greatest(block, base + n) AS high",
        )
    )


class _SetOverlapCounter:
    """Computes one-to-many intersection sizes over a column of non-empty sets."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        encoded = pc.list_flatten(column).combine_chunks().dictionary_encode()
        self.sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
        self._elements, self._offsets = encoded.indices.to_numpy(), counts_to_offsets(
            self.sizes
        )
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_elements = self._elements[self._offsets[row] : self._offsets[row + 1]]
        candidate_elements = self._elements[
            concat_ranges(self._offsets[candidates], self.sizes[candidates])
        ]
        self._marked[row_elements] = True
        is_shared = self._marked[candidate_elements]
        self._marked[row_elements] = False
        return np.add.reduceat(
            is_shared, counts_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def _spanning_links(tile: pa.Table, jaccard: JaccardThreshold) -> pa.Table:
    """Return the edges of a spanning forest over the labels connected by a tile's similar pairs."""
    buckets = _SetOverlapCounter(tile["buckets"])
    shingles = _SetOverlapCounter(tile["shingles"])
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    is_single_block = tile["low"][0] == tile["high"][0]
    edges = []
    for row in range(1, len(tile)):
        is_eligible = is_single_block | (blocks[:row] != blocks[row])
        candidates = np.flatnonzero(is_eligible & (labels[:row] != labels[row]))
        candidates = candidates[buckets.overlaps(row, candidates) > 0]
        if len(candidates):
            overlaps = shingles.overlaps(row, candidates)
            matches = candidates[
                jaccard.accepts(
                    overlaps, shingles.sizes[row], shingles.sizes[candidates]
                )
            ]
            for label in set(labels[matches]):
                edges.append((labels[row], label))
                labels[labels == label] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
