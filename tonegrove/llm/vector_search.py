"""Exact top-k inner product search over a sharded M-tree index.

Vectors are partitioned into shards of bounded size. Each shard is indexed as one tree, stored as
one row per page. Every query block searches every tree and emits only its local top-k matches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegrove.llm.mtree import LOWEST, Page, BestFirstSearch, bulk_load
from tonegrove.runtime import materialize
from tonegrove.skew import top_per_group

INDEX_SCHEMA = """dims int, shard int, page int, is_leaf boolean, targets array<bigint>,
    vectors array<bigint>, lifts array<double>, parent_distances array<double>,
    radii array<double>"""
_MATCH_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"

# Bounds search memory: the queues scale with this batch size times the tree's page count.
QUERY_BATCH_SIZE = 1024


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    *,
    shard_rows: int = 32_768,
    page_entries: int = 64,
) -> DataFrame:
    """Build an M-tree index of integer vectors, one row per page, that can be saved as a table.

    Rows with a null id, vector or component are dropped. Separate trees are built for each vector
    length. Duplicate rows are all indexed and are distributed across shards like any other rows.
    """
    if page_entries < 2:
        raise ValueError("A page must hold at least two entries.")
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(vectors.count() / shard_rows), parallelism)
    # Shard by row position, since hashing the content would send all duplicates to one shard.
    # Materialize the assignment so that it stays the same across task retries.
    shard = pmod(F.hash(monotonically_increasing_id()), lit(n_shards))
    valid_df = materialize(valid_df.withColumn("shard", shard))
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def build_tree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tree_key = {"dims": key[0].as_py(), "shard": key[1].as_py()}
        pages = bulk_load(group["id"].to_numpy(), _to_matrix(group), page_entries)
        page_rows = (
            page._replace(vectors=page.vectors.ravel())._asdict() for page in pages
        )
        return pa.Table.from_pylist(
            [
                tree_key | row | {"page": page_id}
                for page_id, row in enumerate(page_rows)
            ],
            schema,
        )

    partitioned_df = valid_df.repartitionById(n_shards, "shard")
    return partitioned_df.groupBy("dims", "shard").applyInArrow(
        build_tree, INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    *,
    block_queries: int = 32_768,
) -> DataFrame:
    """Return each query's top `k` by inner product as `query_id`, `rank`, `vec_id` and `score`.

    A query is compared with all vectors of the same length and a different id; if there are fewer
    than `k`, all are returned. Ties go to the smaller id. Queries containing nulls are dropped,
    and the rest are deduplicated. Scores that overflow 64 bits are clamped. The result is empty
    if the index or the query set is empty. Other columns are ignored.
    """
    index = materialize(index)
    query_df = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    query_df = materialize(query_df.withColumn("query_hash", xxhash64("id", "vector")))
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(math.ceil(query_df.count() / block_queries), 1)

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def group_by_tile(df: DataFrame):
        """Group by (shard, block) tile, using explicit partition ids as tiles are few and costly."""
        n_tasks = max(n_shards, n_blocks) * min(n_shards, n_blocks, 4)
        task = (col("shard").cast("bigint") * n_blocks + col("block")) % n_tasks
        partitioned_df = df.withColumn("task", task.cast("int")).repartitionById(
            n_tasks, "task"
        )
        return partitioned_df.groupBy("task", "dims", "shard", "block")

    block_id = pmod("query_hash", lit(n_blocks)).cast("int")
    trees = group_by_tile(index.withColumn("block", explode_range(n_blocks)))
    query_blocks = group_by_tile(
        query_df.withColumn("block", block_id).withColumn(
            "shard", explode_range(n_shards)
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
        pages = _deserialize_pages(tree)
        starts = range(0, len(block) if pages else 0, QUERY_BATCH_SIZE)
        results = (
            _find_top_k_matches(pages, block.slice(start, QUERY_BATCH_SIZE), k)
            for start in starts
        )
        return pa.Table.from_batches(
            [pa.record_batch(cols, schema) for cols in results], schema
        )

    matches = trees.cogroup(query_blocks).applyInArrow(search_tree, _MATCH_SCHEMA)
    top_k_df = top_per_group(
        matches, ["query_id", "query_hash"], [-col("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
        array_size(vector_column).alias("dims"),
    )
    return df.where(isnotnull("id") & forall("vector", isnotnull))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), table["dims"][0].as_py())
    )


def _deserialize_pages(tree: pa.Table) -> list[Page]:
    tree, pages = tree.sort_by("page"), []
    for row in range(len(tree)):
        arrays = (tree[field][row].values.to_numpy() for field in Page._fields[1:])
        page = Page(tree["is_leaf"][row].as_py(), *arrays)
        shape = len(page.targets), tree["dims"][row].as_py()
        pages.append(page._replace(vectors=page.vectors.reshape(shape)))
    return pages


def _find_top_k_matches(
    pages: list[Page], queries: pa.Table, k: int
) -> list[np.ndarray]:
    ids = queries["id"].to_numpy()
    hashes = queries["query_hash"].to_numpy()
    search = BestFirstSearch(pages, ids, _to_matrix(queries), k)
    is_match = search.scores > LOWEST
    query_idx = is_match.nonzero()[0]
    return [
        ids[query_idx],
        hashes[query_idx],
        search.ids[is_match],
        search.scores[is_match],
    ]
