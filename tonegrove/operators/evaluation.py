"""Clustering quality metrics. Inputs have `track_id`, `scaled`, `cluster_id` and `sq_distance`."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    size,
    var_pop,
)

from tonegrove.defaults import TOP_K
from tonegrove.functions.vectors import literal_vector
from tonegrove.kernels.arrays import to_matrix
from tonegrove.kernels.centers import silhouettes
from tonegrove.models import MinMaxScalerParams
from tonegrove.operators.recommend import cluster_lists
from tonegrove.runtime import create_small_dataframe

# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 10_000


class ClusterStats(NamedTuple):
    """Size, centroid and mean squared distance to it for each non-empty cluster, ordered by id."""

    ids: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def compute_cluster_stats(clustered: DataFrame) -> ClusterStats:
    """Compute cluster statistics in one aggregation, collecting a row per cluster and dimension."""
    values = clustered.selectExpr("cluster_id", "posexplode(scaled) AS (dim, x)")
    dim_stats = values.groupBy("cluster_id", "dim").agg(
        count("x"), avg("x"), var_pop("x")
    )
    rows = sorted(dim_stats.collect())
    n_dims = rows[-1].dim + 1 if rows else 1
    ids, _, sizes, means, variances = (
        np.array(rows).reshape(-1, n_dims, 5).transpose(2, 0, 1)
    )
    return ClusterStats(
        ids[:, 0].astype(np.int32), sizes[:, 0], means, variances.sum(axis=1)
    )


def with_silhouettes(clustered: DataFrame, stats: ClusterStats) -> DataFrame:
    """Add `next_cluster_id` and `silhouette`; both are null with fewer than two clusters."""
    schema = "struct<next_cluster_id int, silhouette double>"
    ids, sizes, means, spreads = stats

    @arrow_udf(schema)
    def score_vectors(vectors: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        cluster_indices = ids.searchsorted(cluster_ids.to_numpy())
        next_best, scores = silhouettes(
            to_matrix(vectors), cluster_indices, sizes, means, spreads
        )
        columns = [ids[next_best], scores]
        return pa.StructArray.from_arrays(columns, ["next_cluster_id", "silhouette"])

    result = (
        score_vectors("scaled", "cluster_id")
        if len(ids) > 1
        else lit(None).cast(schema)
    )
    return clustered.withColumn("_fit", result).select(*clustered.columns, "_fit.*")


def clustering_scores(clustered: DataFrame) -> DataFrame:
    """Return one row with `n_tracks`, non-empty `n_clusters`, mean `silhouette` and `wssse`."""
    stats = compute_cluster_stats(clustered)
    return with_silhouettes(clustered, stats).selectExpr(
        "count(*) AS n_tracks",
        f"{len(stats.ids)} AS n_clusters",
        "avg(silhouette) AS silhouette",
        "coalesce(sum(sq_distance), 0D) AS wssse",
    )


def generate_cluster_ids(spark: SparkSession, k: int) -> DataFrame:
    """Generate cluster ids 0 to `k - 1` so that reports can include empty clusters."""
    return create_small_dataframe(
        spark, [(cluster_id,) for cluster_id in range(k)], "cluster_id int"
    )


def describe_clusters(clustered: DataFrame, k: int) -> DataFrame:
    """Return each cluster's size, squared error, radius and the track nearest its center."""
    summary = clustered.groupBy("cluster_id").agg(
        expr("count(*) AS n_tracks"),
        expr("sum(sq_distance) AS wssse"),
        expr("sqrt(max(sq_distance)) AS radius"),
        expr("min(struct(sq_distance, track_id)).track_id AS typical_track_id"),
    )
    all_clusters = generate_cluster_ids(clustered.sparkSession, k).join(
        summary, "cluster_id", "left"
    )
    return all_clusters.fillna(0, ["n_tracks", "wssse"])


def describe_dimensions(catalog: DataFrame, scaler: MinMaxScalerParams) -> DataFrame:
    """Profile each dimension: min, max, approximate percentiles and out-of-range counts."""
    value = col("value")
    percentiles = percentile_approx(value, [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    values = catalog.selectExpr("posexplode(audio_features) AS (dim, value)")
    profile = values.groupBy("dim").agg(
        count("*").alias("n_tracks"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        count_if(value < get(literal_vector(scaler.lo), "dim")).alias("n_below"),
        count_if(value > get(literal_vector(scaler.hi), "dim")).alias("n_above"),
        percentiles.alias("p"),
    )
    return profile.selectExpr(
        "* EXCEPT (p)", "p[0] AS p01", "p[1] AS p50", "p[2] AS p99"
    )


def compute_cluster_migration(tracks: DataFrame, n: int = TOP_K) -> DataFrame:
    """Count shared tracks and list entries per (`old_cluster_id`, `new_cluster_id`) pair."""

    def build_lists(prefix: str) -> DataFrame:
        lists = cluster_lists(
            tracks.selectExpr("track_id", f"{prefix}_cluster_id AS cluster_id"), n
        )
        return lists.toDF(f"{prefix}_cluster_id", f"{prefix}_list")

    old_size = F.sum("n_tracks").over(Window.partitionBy("old_cluster_id"))
    return (
        tracks.groupBy("old_cluster_id", "new_cluster_id")
        .agg(count("*").alias("n_tracks"))
        .join(build_lists("old"), "old_cluster_id")
        .join(build_lists("new"), "new_cluster_id")
        .select(
            "old_cluster_id",
            "new_cluster_id",
            "n_tracks",
            (col("n_tracks") / old_size).alias("share_of_old"),
            size(array_intersect("old_list", "new_list")).alias("n_list_kept"),
        )
    )


def compute_recall_by_probes(
    seeds: DataFrame, neighbours: DataFrame, max_probes: int
) -> DataFrame:
    """Compute recall of the true `neighbours` when probing 1 to `max_probes` clusters.

    `seeds` has `seed_id` and `probed`, an array of cluster ids in probe order.
    """
    hit_count_exprs = ", ".join(
        f"count_if(array_position(probed, cluster_id) BETWEEN 1 AND {n_probes})"
        for n_probes in range(1, max_probes + 1)
    )
    totals = seeds.join(neighbours, "seed_id", "left").selectExpr(
        "count_if(coalesce(rank, 1) = 1) AS n_seeds",
        "count(rank) AS n_neighbours",
        f"array({hit_count_exprs}) AS found",
    )
    return totals.selectExpr("*", "posexplode(found) AS (i, n_found)").selectExpr(
        "i + 1 AS n_probes",
        "n_seeds",
        "n_neighbours",
        "n_found",
        "try_divide(n_found, n_neighbours) AS recall",
    )
