"""Min-max scaling and k-means over a table of vectors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from tonegrove.defaults import MAX_ITERATIONS, N_CLUSTERS, SEED, TOLERANCE
from tonegrove.functions.vectors import min_max_scale, to_ml_vector
from tonegrove.kernels.arrays import to_matrix, to_vectors
from tonegrove.kernels.centers import (
    member_sums,
    update_centers,
    nearest_center,
    squared_distances,
)
from tonegrove.models import ClusterModel, MinMaxScalerParams
from tonegrove.operators.blocks import VectorBlocks


def fit_scaler(rows: DataFrame, vector: str = "audio_features") -> MinMaxScalerParams:
    """The range of each dimension."""
    values = rows.select(posexplode(vector).alias("dim", "value"))
    ranges = sorted(values.groupBy("dim").agg(F.min("value"), F.max("value")).collect())
    _, lo, hi = np.array(ranges, dtype=float).reshape(-1, 3).T
    return MinMaxScalerParams(lo, hi)


def scale_features(
    rows: DataFrame, scaler: MinMaxScalerParams, vector: str = "audio_features"
) -> DataFrame:
    """Add `scaled`: the vector mapped so that the scaler's range becomes 0 to 1."""
    return rows.withColumn("scaled", min_max_scale(vector, scaler))


def assign_nearest_center(
    rows: DataFrame, centers: np.ndarray, vector: str = "scaled"
) -> DataFrame:
    """Add each row's nearest center `cluster_id` (ties lowest) and its `sq_distance` to it.

    Without centers no row can be placed, and the result is empty.
    """

    @arrow_udf("cluster_id int, sq_distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        chosen = nearest_center(matrix, centers)
        distances = squared_distances(matrix, centers[chosen])
        return pa.StructArray.from_arrays(
            [chosen, distances], ["cluster_id", "sq_distance"]
        )

    placed = (rows if len(centers) else rows.limit(0)).withColumn(
        "_nearest", nearest(vector)
    )
    # A later join would guard a nullable cluster id with a filter, and so run the function twice.
    cluster_id = expr("coalesce(_nearest.cluster_id, -1)")
    fields = {"cluster_id": cluster_id, "sq_distance": col("_nearest.sq_distance")}
    return placed.withColumns(fields).drop("_nearest")


def apply_model(
    rows: DataFrame, model: ClusterModel, vector: str = "audio_features"
) -> DataFrame:
    """Add `scaled`, `cluster_id` and `sq_distance` to a table or a stream, with no refit."""
    return assign_nearest_center(
        scale_features(rows, model.scaler, vector), model.centers
    )


def nearest_center_ids(vector: str, centers: np.ndarray, n: int) -> Column:
    """The ids of a vector's `n` nearest centers, nearest first; ties go to the lowest."""

    @arrow_udf("array<int>")
    def ranking(vectors: pa.Array) -> pa.Array:
        distances = squared_distances(to_matrix(vectors)[:, None], centers)
        return to_vectors(
            distances.argsort(axis=1, kind="stable")[:, :n].astype(np.int32)
        )

    return ranking(vector)


def get_initial_centers(scaled: DataFrame, k: int) -> np.ndarray:
    """The scaled vectors of the `k` lowest track ids: a start that no partitioning can change."""
    if k < 1:
        raise ValueError(f"A clustering has at least one cluster, not {k}.")
    return np.array(
        [row.scaled for row in scaled.orderBy("track_id").select("scaled").take(k)]
    )


def _add_sums(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    return [a + b for a, b in zip(left, right)]


def refine_centers(
    rows: DataFrame,
    starts: Sequence[np.ndarray],
    vector: str = "scaled",
    max_updates: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from each of several `starts`, which share their passes over the data.

    An update is one pass without a shuffle, in which each task reports a count and a sum per
    center. A fit ends after `max_updates`, or once no center moves more than `tolerance`.
    """
    fitted = list(starts)
    moving = [index for index, centers in enumerate(fitted) if len(centers)]
    with VectorBlocks(rows, vector) as blocks:
        for _ in range(max_updates):
            current = [fitted[index] for index in moving]
            count_members = partial(member_sums, center_sets=current)
            sums = blocks.summarize(count_members, _add_sums) if moving else None
            if sums is None:
                break
            for index, before, totals in zip(list(moving), current, sums):
                fitted[index] = update_centers(before, totals)
                if np.linalg.norm(fitted[index] - before, axis=1).max() <= tolerance:
                    moving.remove(index)
    return fitted


def fit_reproducible(
    catalog: DataFrame, k: int = N_CLUSTERS, max_updates: int = MAX_ITERATIONS
) -> ClusterModel:
    """Fit a scaler and `k` centers that are the same on every run and cluster layout.

    `catalog` has `track_id` and `audio_features`, and is read several times: materialize it.
    """
    scaler = fit_scaler(catalog)
    scaled = scale_features(catalog, scaler)
    [centers] = refine_centers(
        scaled, [get_initial_centers(scaled, k)], max_updates=max_updates
    )
    return ClusterModel(scaler, centers)


def fit_seeded(
    catalog: DataFrame, k: int = N_CLUSTERS, seed: int = SEED
) -> ClusterModel:
    """Fit a scaler and MLlib's k-means, whose start is better but depends on the partitioning."""
    scaler = fit_scaler(catalog)
    if k < 2 or not scaler.saw_differences:
        # MLlib fails on fewer than two centers, and with so few the start does not matter.
        return fit_reproducible(catalog, min(k, 1))
    features = scale_features(catalog, scaler).select(
        to_ml_vector("scaled").alias("features")
    )
    fitted = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(features)
    return ClusterModel(scaler, np.array(fitted.clusterCenters()))
