"""Connected components of an edge list by star contraction, based on Kiveris et al. (2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from tonegrove.llm.scratch import ScratchSpace


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_per_task: int = 1 << 20
) -> DataFrame:
    """Label each `node` of an integer edge list with its `component`, the lowest reachable node.

    Each iteration contracts every partition's edges into stars, then reconnects each edge to the
    minimum neighbour of its lower endpoint. This converges to one star per component in a few
    iterations, even for long chains. To avoid skew, the edges of a high-degree node are
    partitioned by their other endpoints.
    """
    edges = scratch.table(edges.toDF("high", "low"))
    partition_keys = ["high", "low"]
    n_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    while True:
        stars = edges.repartition(n_tasks, *partition_keys).mapInArrow(
            _contract_to_stars, "high bigint, low bigint"
        )
        stars = scratch.table(stars)
        neighbours = (
            stars.union(stars.select("low", "high"))
            .toDF("node", "other")
            .groupBy("node")
        )
        nodes = neighbours.agg(
            least("node", F.min("other")).alias("component"),
            F.max("other").alias("highest"),
        )
        nodes = scratch.table(nodes)
        if nodes.filter("component < node AND component < highest").count() == 0:
            return nodes.drop("highest")
        next_edges = stars.join(nodes, expr("low = node")).selectExpr(
            "high", "component AS low"
        )
        edges, partition_keys = next_edges, ["high"]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one edge from each non-root node to the lowest node of its partition-local component."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := edges[0] != edges[1]).any():
        edges = edges[:, is_unmerged]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})
