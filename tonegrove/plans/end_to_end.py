"""End-to-end job: feature extraction, clustering and listener recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonegrove.defaults import TOP_K, N_CLUSTERS
from tonegrove.functions.identifiers import track_number
from tonegrove.kernels.sound import Analysis
from tonegrove.operators import clustering, recommend
from tonegrove.operators.shapes import compute_fingerprint
from tonegrove.plans import inputs
from tonegrove.plans.feature_tables import write_global_features
from tonegrove.plans.resumable import analysis_digest
from tonegrove.plans.training import report_scores, save_model_and_catalog
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.skew import first_per_group
from tonegrove.sources.workspace import Workspace


def audio_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    k: int = N_CLUSTERS,
    n: int = TOP_K,
) -> DataFrame:
    """Build every listener's recommendations from audio files, including each track's path.

    Writes the same outputs as `build_feature_table_global` and `train_and_recommend_listeners`.
    The first two stages are tagged with a digest of the corpus listing and the settings, so a
    restart reruns only the incomplete stages.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    files = inputs.read_audio_for_decoding(workspace, audio_root)
    features_tag = _corpus_tag(files, analysis)
    clusters_tag = f"{features_tag}-k{k}"

    features_table = workspace.table("feature_docs")
    clusters_table = workspace.table("clustered_catalog")
    if features_table.is_at(features_tag):
        documents = features_table.read()
    else:
        documents = write_global_features(workspace, files, analysis, features_tag)
    if clusters_table.exists() and clusters_table.tags()[-1].endswith(clusters_tag):
        clustered = clusters_table.read()
    else:
        catalog = materialize(_deduplicate_tracks(documents))
        model = clustering.fit_reproducible(catalog, k)
        clustered = save_model_and_catalog(workspace, model, catalog, clusters_tag)

    top_tracks = recommend.get_top_tracks(clustered, n, "path")
    owned_tracks = recommend.parse_song_track_ids(
        inputs.read_library_entries(workspace)
    ).select("email", "track_id")
    candidate_lists = recommend.build_candidate_lists(
        owned_tracks, clustered, recommend.collect_track_lists(top_tracks)
    )
    recommendations = recommend.with_list_details(
        recommend.exclude_owned_tracks(candidate_lists), top_tracks
    )
    recommendations = recommendations.select("email", "track_id", "cluster_id", "path")
    written, _ = run_concurrently(
        spark,
        lambda: workspace.save("listener_recommendations", recommendations),
        lambda: report_scores(workspace, clustered),
    )
    return written


def _corpus_tag(files: DataFrame, analysis: Analysis) -> str:
    listing = files.select("path", "size_bytes", "modified_at")
    return f"{compute_fingerprint(listing)}-{analysis_digest(analysis)}"


def _deduplicate_tracks(documents: DataFrame) -> DataFrame:
    """Keep the document with the lowest path for each numeric track id."""
    numeric_id = track_number("track_id").alias("track_id")
    parsed = documents.select(numeric_id, "doc_id", "path", "audio_features")
    return first_per_group(
        parsed.filter("track_id IS NOT NULL"), ["track_id"], ["path"]
    )
