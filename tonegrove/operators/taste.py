"""Listener taste profiles derived from owned tracks, and recommendation coverage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from tonegrove.defaults import CATALOG_FEATURE_DIM
from tonegrove.functions.accounts import GENRES
from tonegrove.functions.vectors import mean_vector
from tonegrove.operators.evaluation import generate_cluster_ids
from tonegrove.operators.recommend import with_clusters
from tonegrove.skew import join_lookup

# Sentinel genre for all listeners, with or without genres, used to compute the baseline shares.
_ALL_GENRES = "*"


def compute_taste_vectors(
    owned_tracks: DataFrame, tracks: DataFrame, n_dims: int = CATALOG_FEATURE_DIM
) -> DataFrame:
    """Compute `n_tracks` and the mean `scaled` vector for each listener who owns any of `tracks`."""
    taste_vector = mean_vector("scaled", n_dims).alias("scaled")
    vectors = join_lookup(owned_tracks, tracks, ["track_id"])
    return vectors.groupBy("email").agg(count("*").alias("n_tracks"), taste_vector)


def compute_genre_affinity(
    listeners: DataFrame, owned_tracks: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Compute listener and owned-track counts, share and lift per declared genre and cluster.

    Lift is relative to the cluster's share across all listeners.
    """
    declared_genres = array_intersect(coalesce("genres", array()), lit(list(GENRES)))
    listener_genres = listeners.select(
        "email", array_append(declared_genres, _ALL_GENRES).alias("genres")
    )
    genre_cluster_counts = (
        with_clusters(owned_tracks, clustered)
        .groupBy("email", "cluster_id")
        .count()
        .join(listener_genres, "email")
        .selectExpr("explode(genres) AS genre", "cluster_id", "count")
        .groupBy("genre", "cluster_id")
        .agg(expr("count(*) AS n_listeners"), expr("sum(count) AS n_holdings"))
    )
    share = col("n_holdings") / F.sum("n_holdings").over(Window.partitionBy("genre"))
    baseline_share = F.max(when(col("genre") == _ALL_GENRES, col("share")))
    lift = col("share") / baseline_share.over(Window.partitionBy("cluster_id"))
    affinity = genre_cluster_counts.withColumn("share", share).withColumn("lift", lift)
    return affinity.filter(col("genre") != _ALL_GENRES)


def compute_coverage(
    recommendations: DataFrame, clustered: DataFrame, k: int
) -> DataFrame:
    """Compute each cluster's size, recommendation and listener counts, and track coverage."""
    cluster_sizes = clustered.groupBy("cluster_id").agg(expr("count(*) AS n_tracks"))
    recommendation_counts = recommendations.groupBy("cluster_id").agg(
        expr("count(*) AS n_recommendations"),
        expr("count(DISTINCT email) AS n_listeners"),
        expr("count(DISTINCT track_id) AS n_tracks_recommended"),
    )
    return (
        generate_cluster_ids(clustered.sparkSession, k)
        .join(cluster_sizes, "cluster_id", "left")
        .join(recommendation_counts, "cluster_id", "left")
        .fillna(0)
        .withColumn("coverage", try_divide("n_tracks_recommended", "n_tracks"))
    )
