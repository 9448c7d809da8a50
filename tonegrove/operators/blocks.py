"""Matrix-based aggregations that compute a partial summary per partition, then merge them."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from tonegrove.kernels.arrays import to_matrix

Summary = TypeVar("Summary")

# Above this partition count, partial summaries are merged on the executors before being collected.
MAX_COLLECTED = 256

_SUMMARY_SCHEMA = StructType([StructField("summary", BinaryType())])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matrix = to_matrix(batch.column(0))
        yield pa.record_batch({"width": [matrix.shape[1]], "block": [matrix.tobytes()]})


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, block in zip(batch["width"].to_pylist(), batch["block"]):
        yield np.frombuffer(block.as_buffer()).reshape(-1, width)


def _aggregate_partitions(
    df: DataFrame,
    n_partitions: int,
    summarize_batch: Callable[[pa.RecordBatch], Iterator[Summary]],
    merge_fn: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (
            summary
            for batch in filter(len, batches)
            for summary in summarize_batch(batch)
        )
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge_fn, summaries, first))]}
            )

    def deserialize_summaries(batch: pa.RecordBatch) -> Iterator[Summary]:
        return map(pickle.loads, batch["summary"].to_pylist())

    partials = df.mapInArrow(merge_partition, _SUMMARY_SCHEMA)
    if n_partitions > MAX_COLLECTED:
        n_reducers = math.isqrt(n_partitions)
        return _aggregate_partitions(
            partials.repartition(n_reducers),
            n_reducers,
            deserialize_summaries,
            merge_fn,
        )
    collected = [pickle.loads(row.summary) for row in partials.collect()]
    return reduce(merge_fn, collected) if collected else None


def summarize(
    df: DataFrame,
    vector_column: str,
    summarize_fn: Callable[[np.ndarray], Summary],
    merge_fn: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Aggregate a scanned or materialized vector column in one pass. Return None if empty."""
    vectors = df.select(vector_column)

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[Summary]:
        yield summarize_fn(to_matrix(batch.column(0)))

    return _aggregate_partitions(
        vectors, vectors.rdd.getNumPartitions(), summarize_batch, merge_fn
    )


class VectorBlocks:
    """A vector column cached as dense blocks, for iterative model fitting.

    Each pass transfers whole blocks instead of converting rows. If an executor is lost, its blocks
    are recomputed from `df`, which should be a scan or materialized. Use as a context manager.
    """

    def __init__(self, df: DataFrame, vector_column: str) -> None:
        vectors = df.select(vector_column)
        self._n_partitions = vectors.rdd.getNumPartitions()
        self._blocks = vectors.mapInArrow(_pack_blocks, "width bigint, block binary")

    def __enter__(self) -> VectorBlocks:
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def summarize(
        self,
        summarize_fn: Callable[[np.ndarray], Summary],
        merge_fn: Callable[[Summary, Summary], Summary],
    ) -> Summary | None:
        """Aggregate all blocks in one pass. Return None if there are no rows."""

        def summarize_batch(batch: pa.RecordBatch) -> Iterator[Summary]:
            return map(summarize_fn, _unpack_blocks(batch))

        return _aggregate_partitions(
            self._blocks, self._n_partitions, summarize_batch, merge_fn
        )
