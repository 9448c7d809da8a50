"""Reports on the catalog's feature vectors, the saved model and candidate replacement models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegrove.defaults import TOP_K, N_CLUSTERS, SEED
from tonegrove.models import MinMaxScalerParams
from tonegrove.operators import clustering, evaluation
from tonegrove.operators.model_families import (
    MODEL_FAMILIES,
    METRICS_SCHEMA,
    fit_predict,
    rate_clustering,
)
from tonegrove.operators.neighbours import find_similar_tracks
from tonegrove.plans import inputs
from tonegrove.runtime import materialize, create_small_dataframe, run_concurrently
from tonegrove.sources.workspace import Workspace


def profile_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per dimension, outliers that distort scaling and values outside the saved range."""
    workspace = Workspace(spark, data_dir)
    scaler = inputs.saved_model(workspace).scaler
    return evaluation.describe_dimensions(inputs.read_catalog(workspace), scaler)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved cluster's size, squared error, radius and track nearest to the center."""
    workspace = Workspace(spark, data_dir)
    model = inputs.saved_model(workspace)
    clustered = inputs.clustered_catalog(workspace, model)
    return evaluation.describe_clusters(clustered, len(model.centers))


def evaluate_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the saved model on the whole catalog by silhouette and squared error."""
    clustered = materialize(
        inputs.clustered_catalog(Workspace(spark, data_dir)).drop("doc_id")
    )
    return evaluation.clustering_scores(clustered)


def track_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's silhouette score and next-best cluster."""
    clustered = materialize(
        inputs.clustered_catalog(Workspace(spark, data_dir)).drop("doc_id")
    )
    silhouettes = evaluation.with_silhouettes(
        clustered, evaluation.compute_cluster_stats(clustered)
    )
    return silhouettes.select("track_id", "cluster_id", "next_cluster_id", "silhouette")


def _fit_and_scale_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MinMaxScalerParams]:
    catalog = inputs.read_training_catalog(Workspace(spark, data_dir))
    scaler = clustering.fit_scaler(catalog)
    return (
        clustering.scale_features(catalog, scaler).select("track_id", "scaled"),
        scaler,
    )


def _mark_best(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Add `is_best`, flagging the first row with the highest non-null value in the last column."""
    best_row = max(
        (row for row in rows if row[-1] is not None),
        key=lambda row: row[-1],
        default=None,
    )
    return create_small_dataframe(
        spark, [(*row, row is best_row) for row in rows], f"{schema}, is_best boolean"
    )


def tune_k(
    spark: SparkSession, data_dir: str, *, ks: Sequence[int] = (2, 5, 10, 20, 40)
) -> DataFrame:
    """Compare cluster counts and flag the one with the best silhouette score.

    All models are fitted deterministically and together, sharing each pass over the catalog.
    """
    ks = sorted(set(ks))
    scaled, _ = _fit_and_scale_catalog(spark, data_dir)
    initial_centers = clustering.get_initial_centers(scaled, ks[-1])
    centers_per_k = clustering.refine_centers(scaled, [initial_centers[:k] for k in ks])

    def score_candidate(k: int, centers: np.ndarray) -> tuple:
        scores = evaluation.clustering_scores(
            clustering.assign_nearest_center(scaled, centers)
        ).first()
        return k, scores.n_clusters, scores.wssse, scores.silhouette

    rows = run_concurrently(
        spark,
        *(partial(score_candidate, *candidate) for candidate in zip(ks, centers_per_k)),
    )
    return _mark_best(
        spark, rows, "k int, n_clusters int, wssse double, silhouette double"
    )


def retrain_migration(
    spark: SparkSession, data_dir: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Report how retraining would reassign tracks, and how many would remain in a cluster list."""
    workspace = Workspace(spark, data_dir)
    catalog = inputs.read_training_catalog(workspace)
    old_assignments = clustering.apply_model(catalog, inputs.saved_model(workspace))
    old_assignments = old_assignments.select(
        *catalog.columns, col("cluster_id").alias("old_cluster_id")
    )
    new_assignments = clustering.apply_model(
        old_assignments, clustering.fit_reproducible(catalog, k)
    )
    transitions = new_assignments.selectExpr(
        "track_id", "old_cluster_id", "cluster_id AS new_cluster_id"
    )
    return evaluation.compute_cluster_migration(materialize(transitions))


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    reach: float = 1.0,
) -> DataFrame:
    """Fit k-means, bisecting k-means and a Gaussian mixture, and flag the best for recommendation.

    The best family has the highest within-cluster recall of each track's ten nearest neighbours,
    above the chance baseline for its cluster sizes. The neighbour search is exact unless `reach`
    is lowered. Returns no rows if the catalog has fewer than two distinct vectors.
    """
    schema = f"family string, {METRICS_SCHEMA}"
    scaled, scaler = _fit_and_scale_catalog(spark, data_dir)
    if not scaler.saw_differences:
        return _mark_best(spark, [], schema)

    def fit_family(family: str) -> DataFrame:
        return materialize(fit_predict(MODEL_FAMILIES[family], scaled, k, seed))

    neighbours, *predictions = run_concurrently(
        spark,
        lambda: materialize(find_similar_tracks(scaled, scaled, TOP_K, reach)),
        *(partial(fit_family, family) for family in MODEL_FAMILIES),
    )
    metrics = run_concurrently(
        spark, *(partial(rate_clustering, df, neighbours) for df in predictions)
    )
    return _mark_best(
        spark, [(family, *row) for family, row in zip(MODEL_FAMILIES, metrics)], schema
    )
