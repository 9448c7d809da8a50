"""Item-to-item track recommendations from cluster lists and nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tonegrove.defaults import TOP_K, MAX_ITERATIONS, N_CLUSTERS, SEED
from tonegrove.functions.identifiers import track_filename
from tonegrove.functions.vectors import is_valid_vector
from tonegrove.operators import clustering, recommend
from tonegrove.operators.evaluation import compute_recall_by_probes
from tonegrove.operators.neighbours import (
    APPROXIMATE_RADIUS_FACTOR,
    find_similar_tracks,
)
from tonegrove.operators.shapes import explode_vector
from tonegrove.plans import inputs
from tonegrove.plans.training import report_scores, fit_and_save_seeded
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.sources.workspace import Workspace


def _filter_requested_tracks(workspace: Workspace, tracks: DataFrame) -> DataFrame:
    """Filter `tracks` to those in `track_requests`, adding the request count as `n_requests`."""
    requests = recommend.parse_requests(workspace.read("track_requests"))
    request_counts = requests.groupBy("track_id").agg(count("*").alias("n_requests"))
    return tracks.join(request_counts, "track_id")


def write_cluster_lists(
    workspace: Workspace, clustered: DataFrame, n: int
) -> DataFrame:
    """Overwrite `cluster_top_tracks` and return the saved table."""
    top_tracks = recommend.get_top_tracks(clustered, n)
    file_name = track_filename("track_id")
    cluster_lists = top_tracks.select(
        "cluster_id", "rank", "track_id", file_name.alias("file_name")
    )
    return workspace.save("cluster_top_tracks", cluster_lists)


def lookup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled vector of every requested catalog track."""
    workspace = Workspace(spark, data_dir)
    requested_tracks = _filter_requested_tracks(
        workspace, inputs.read_scaled_catalog(workspace)
    )
    return explode_vector(requested_tracks, "scaled", "scaled").select(
        "track_id", "dim", "scaled", "n_requests"
    )


def cluster_top_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = TOP_K
) -> DataFrame:
    """Build the serving table of each cluster's recommended tracks. Writes `cluster_top_tracks`."""
    workspace = Workspace(spark, data_dir, out_dir)
    return write_cluster_lists(workspace, inputs.clustered_catalog(workspace), n)


def recommend_for_tracks(
    spark: SparkSession, data_dir: str, *, n: int = TOP_K
) -> DataFrame:
    """For each request in `track_requests`, return the top tracks of the seed track's cluster."""
    workspace = Workspace(spark, data_dir)
    clustered = inputs.read_track_clusters(workspace)
    requests = recommend.parse_requests(workspace.read("track_requests"))
    seeds = recommend.with_clusters(requests, clustered).withColumnRenamed(
        "track_id", "seed_id"
    )
    recommendations = recommend.recommend_for_seeds(
        seeds, recommend.cluster_lists(clustered, n)
    )
    return recommendations.select(
        "request_id", "rank", "seed_id", "cluster_id", "track_id"
    )


def train_and_recommend_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    n: int = TOP_K,
) -> DataFrame:
    """Train on the feature store and, for every track, recommend its cluster's top tracks.

    Writes `saved_model`, `clustered_catalog`, `clustering_scores` and `track_recommendations`,
    the serving table for `recommend_for_track`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    clustered = fit_and_save_seeded(workspace, inputs.read_catalog(workspace), k, seed)
    recommendations = recommend.recommend_for_every_track(clustered, n)
    saved_recommendations, _ = run_concurrently(
        spark,
        lambda: workspace.save("track_recommendations", recommendations),
        lambda: report_scores(workspace, clustered),
    )
    return saved_recommendations


def recommend_for_track(
    spark: SparkSession, data_dir: str, *, track_id: int = 3
) -> DataFrame:
    """Look up one track in the saved `track_recommendations`. Returns no rows for an unknown id."""
    recommendations = Workspace(spark, data_dir).read("track_recommendations")
    return recommendations.filter(col("seed_id") == track_id).orderBy("rank")


def recommend_item_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 64,
    k: int = N_CLUSTERS,
    n: int = TOP_K,
    max_updates: int = MAX_ITERATIONS,
) -> DataFrame:
    """Scale and cluster the generic item vectors in `embeddings`, and generate recommendations."""
    items = Workspace(spark, data_dir).read("embeddings")
    features_expr = "CAST(embedding AS ARRAY<DOUBLE>) AS audio_features"
    catalog = items.selectExpr("vec_id AS track_id", features_expr)
    catalog = catalog.filter(is_valid_vector("audio_features", width))
    model = clustering.fit_reproducible(catalog, k, max_updates)
    clustered = clustering.apply_model(catalog, model).select("track_id", "cluster_id")
    return recommend.recommend_for_every_track(materialize(clustered), n)


def nearest_in_cluster(
    spark: SparkSession, data_dir: str, *, n: int = TOP_K
) -> DataFrame:
    """Find the exact `n` nearest neighbours of each requested track within its cluster."""
    workspace = Workspace(spark, data_dir)
    model = inputs.saved_model(workspace)
    clustered = inputs.clustered_catalog(workspace, model)
    tracks = materialize(
        clustered.selectExpr("track_id", "scaled", "cluster_id AS zone")
    )
    return find_similar_tracks(
        _filter_requested_tracks(workspace, tracks),
        tracks,
        n,
        n_zones=len(model.centers),
    )


def approximate_nearest_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n: int = TOP_K,
    reach: float = APPROXIMATE_RADIUS_FACTOR,
) -> DataFrame:
    """Precompute `n` approximate nearest neighbours for every track. Writes `track_neighbours`.

    `reach` trades compute cost for recall; 1 is an exact search.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tracks = materialize(inputs.read_scaled_catalog(workspace))
    return workspace.save(
        "track_neighbours", find_similar_tracks(tracks, tracks, n, reach)
    )


def cluster_search_recall(
    spark: SparkSession, data_dir: str, *, n: int = TOP_K, max_probes: int = 3
) -> DataFrame:
    """Measure nearest-neighbour recall for the requested tracks by number of clusters probed."""
    workspace = Workspace(spark, data_dir)
    model = inputs.saved_model(workspace)
    tracks = materialize(
        inputs.clustered_catalog(workspace, model).drop("doc_id", "sq_distance")
    )
    probed_cluster_ids = clustering.nearest_center_ids(
        "scaled", model.centers, max_probes
    )
    seeds = materialize(
        _filter_requested_tracks(workspace, tracks).withColumn(
            "probed", probed_cluster_ids
        )
    )
    neighbours = recommend.with_clusters(
        materialize(find_similar_tracks(seeds, tracks, n)), tracks
    )
    probes = seeds.selectExpr("track_id AS seed_id", "probed")
    return compute_recall_by_probes(probes, neighbours, max_probes)
