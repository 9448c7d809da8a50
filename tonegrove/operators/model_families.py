"""Fit MLlib clustering algorithms and evaluate their suitability for recommendations."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from tonegrove.defaults import MAX_ITERATIONS
from tonegrove.functions.vectors import to_ml_vector
from tonegrove.operators.evaluation import compute_cluster_stats, with_silhouettes
from tonegrove.operators.recommend import with_clusters

MODEL_FAMILIES = {
    "kmeans": KMeans,
    "bisecting_kmeans": BisectingKMeans,
    "gaussian_mixture": GaussianMixture,
}

METRICS_SCHEMA = (
    "n_clusters int, silhouette double, wssse double, "
    "neighbour_recall double, chance_recall double, score double"
)


def fit_predict(
    estimator_cls: type[Estimator], scaled: DataFrame, k: int, seed: int
) -> DataFrame:
    """Fit an MLlib estimator and add `cluster_id`. The vectors must not all be identical."""
    features = scaled.withColumn("features", to_ml_vector("scaled"))
    model = estimator_cls(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).select(*scaled.columns, "cluster_id")


def rate_clustering(clustered: DataFrame, neighbours: DataFrame) -> tuple:
    """Compute the `METRICS_SCHEMA` values of a clustering, given each track's nearest `neighbours`.

    Recommendations come from the seed's cluster, so `neighbour_recall` measures how often
    neighbours share a cluster. A single cluster would maximize it trivially, so `score` counts only
    the gain over `chance_recall`, the expected recall of random clusters of the same sizes.
    """
    stats = compute_cluster_stats(clustered)
    silhouette = with_silhouettes(clustered, stats).agg(avg("silhouette")).first()[0]
    seeds = clustered.selectExpr("track_id AS seed_id", "cluster_id AS seed_cluster")
    pairs = with_clusters(neighbours, clustered).join(seeds, "seed_id")
    recall = pairs.selectExpr("avg(int(cluster_id = seed_cluster))").first()[0]
    chance_recall = float(((stats.sizes / stats.sizes.sum()) ** 2).sum())
    score = (recall - chance_recall) / (1 - chance_recall) if chance_recall < 1 else 0.0
    return (
        len(stats.ids),
        silhouette,
        float(stats.sizes @ stats.spreads),
        recall,
        chance_recall,
        score,
    )
