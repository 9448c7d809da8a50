"""Streaming ingestion of audio files and feature documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegrove.defaults import TOP_K
from tonegrove.kernels.sound import Analysis
from tonegrove.operators import audio, recommend
from tonegrove.operators.catalog import build_catalog, document_rejection_reason
from tonegrove.operators.clustering import apply_model
from tonegrove.operators.corpus import filter_audio_tracks
from tonegrove.plans import inputs
from tonegrove.plans.extraction import explode_features
from tonegrove.runtime import materialize, spread, run_concurrently
from tonegrove.sources.audio_tree import with_content
from tonegrove.sources.tables import is_file, get_path_version
from tonegrove.sources.workspace import Workspace
from tonegrove.streaming.runner import Stream, upsert


def stream_audio_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Extract raw feature vectors from new files under `audio_root`, or from `audio_files`.

    Appends to `audio_vectors` and `audio_failures`. Hidden and empty files are handled as in the
    batch job, and modified files under `audio_root` are reprocessed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    vectors_table = workspace.table("audio_vectors")
    rejects_table = workspace.table("audio_failures")

    def extract_features(files_df: DataFrame) -> DataFrame:
        files_df = (
            with_content(files_df, audio_root)
            if audio_root
            else spread(files_df, "path")
        )
        return audio.feature_vectors(files_df, analysis)

    def write_batch(results_df: DataFrame, tag: str) -> None:
        run_concurrently(
            spark,
            lambda: vectors_table.append(audio.filter_decoded(results_df), tag),
            lambda: rejects_table.append(audio.filter_failed(results_df), tag),
        )

    stream = Stream(
        workspace, checkpoint or workspace.checkpoint("stream_audio_features"), every
    )
    files_df = (
        stream.new_files(audio_root) if audio_root else stream.replay("audio_files")
    )
    stream.run(filter_audio_tracks(files_df), write_batch, prepare=extract_features)
    return explode_features(vectors_table.read())


def stream_catalog_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: DataFrame | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    n: int = TOP_K,
) -> DataFrame:
    """Assign incoming `feature_docs` to the saved clusters and update cluster sizes and lists.

    Upserts into `live_catalog`, replaces `cluster_lists` and appends to `unusable_documents`. An
    older document that arrives late supersedes the track's current one and may change its cluster.
    If a job replaces the whole feature store, the live catalog is rebuilt from the new store.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    catalog_table = workspace.table("live_catalog")
    lists_table = workspace.table("cluster_lists")
    rejects_table = workspace.table("unusable_documents")
    model = inputs.saved_model(workspace)

    def update_catalog(documents_df: DataFrame, tag: str) -> None:
        incoming_df = build_catalog(documents_df)
        stored_df = catalog_table.read_matching(
            incoming_df.select("track_id"), before=tag
        )
        previous_df = stored_df.selectExpr(
            "track_id", "doc_id AS rival", "cluster_id AS left_cluster"
        )
        accepted_df = incoming_df.join(previous_df, "track_id", "left").filter(
            "rival IS NULL OR doc_id < rival"
        )
        changes_df = materialize(apply_model(accepted_df, model))
        new_lists_df = _refresh_cluster_lists(
            lists_table.read(before=tag), changes_df, catalog_table.read(before=tag), n
        )
        rejected_df = documents_df.withColumn(
            "status", document_rejection_reason()
        ).filter("status IS NOT NULL")
        run_concurrently(
            spark,
            lambda: upsert(catalog_table, changes_df, tag),
            lambda: lists_table.replace(new_lists_df, tag),
            lambda: rejects_table.append(rejected_df, tag),
        )

    def get_generation_id() -> str:
        return "source" if source else _get_store_generation_id(workspace)

    checkpoint, generation_id = (
        checkpoint or workspace.checkpoint("stream_catalog_updates"),
        None,
    )
    while generation_id != get_generation_id():
        generation_id = get_generation_id()
        stream = Stream(workspace, f"{checkpoint}/{generation_id}", every)
        documents_df = source or stream.replay("feature_docs")
        for table in (catalog_table, lists_table):
            if generation_id not in table.tags():
                table.replace(table.read().limit(0), generation_id)
        documents_df = documents_df.select("doc_id", "track_id", "audio_features")
        stream.run(
            documents_df,
            update_catalog,
            until=lambda: get_generation_id() != generation_id,
        )
    return lists_table.read()


def _get_store_generation_id(workspace: Workspace) -> str:
    """Return a feature store ID that is stable across appends and changes on replacement."""
    input_table = workspace.stored_input("feature_docs")
    path = workspace.imported("feature_docs")
    if input_table.exists():
        return input_table.base_tag()
    return (
        get_path_version(workspace.spark, path)
        if is_file(workspace.spark, path)
        else "imported"
    )


def _refresh_cluster_lists(
    lists_df: DataFrame, changes_df: DataFrame, catalog_df: DataFrame, n: int
) -> DataFrame:
    """Return updated cluster lists and sizes, scanning the catalog only if a listed track moved."""
    membership_columns = ["cluster_id", "track_id"]
    reassigned_df = changes_df.filter("left_cluster <> cluster_id")
    candidates_df = (
        lists_df
        if lists_df.join(reassigned_df, "track_id", "left_semi").isEmpty()
        else catalog_df
    )
    unchanged_df = candidates_df.join(changes_df, "track_id", "left_anti").select(
        *membership_columns
    )
    top_tracks_df = recommend.get_top_tracks(
        unchanged_df.unionByName(changes_df.select(*membership_columns)), n
    )
    sizes_df = (
        lists_df.filter("rank = 1")
        .select("cluster_id", "n_tracks")
        .union(changes_df.selectExpr("cluster_id", "1"))
        .union(changes_df.selectExpr("left_cluster", "-1"))
        .groupBy("cluster_id")
        .agg(F.sum("n_tracks").alias("n_tracks"))
    )
    return top_tracks_df.join(sizes_df, "cluster_id")
