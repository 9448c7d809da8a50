"""Ingest new audio into the recommendation catalog without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tonegrove.defaults import CATALOG_FEATURE_DIM, TOP_K
from tonegrove.functions.identifiers import track_number
from tonegrove.kernels.sound import Analysis
from tonegrove.operators import audio, recommend, reduction
from tonegrove.operators.catalog import (
    build_clustered_catalog,
    filter_valid_documents,
    assign_document_ids,
)
from tonegrove.plans import inputs
from tonegrove.plans.archive import read_valid_archive
from tonegrove.plans.resumable import extract_incrementally
from tonegrove.plans.track_recommendations import write_cluster_lists
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.skew import first_per_group, join_materialized
from tonegrove.sources.workspace import Workspace


def onboard_new_audio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    n: int = TOP_K,
) -> DataFrame:
    """Add tracks that have audio but are not in the catalog, and refresh the serving tables.

    Each new track uses its first decodable file in path order. Its features are projected onto the
    components of the `raw_features` archive and assigned a cluster by the saved model; files of
    existing catalog tracks are not decoded. Appends to `feature_docs` and `extractions`, updates
    `clustered_catalog` and `cluster_top_tracks`, and writes `audio_failures`. Returns every track
    this job has added to the store so far, with its cluster's track list. No tracks are added if
    the archive is too small to fit ten components.
    """
    workspace = Workspace(spark, data_dir, out_dir, resumes=True)
    job_name = "onboard_new_audio"
    model = inputs.saved_model(workspace)
    clustered_table = workspace.table("clustered_catalog")
    was_up_to_date = clustered_table.is_at(
        inputs.catalog_tag(workspace.version("feature_docs"), model)
    )
    feature_store = workspace.continued("feature_docs")
    existing_ids = filter_valid_documents(feature_store.read()).selectExpr(
        "track_id AS number"
    )
    existing_ids = materialize(existing_ids.distinct())

    def filter_new_tracks(files: DataFrame) -> DataFrame:
        files_with_ids = files.withColumn("number", track_number("track_id")).dropna(
            subset="number"
        )
        return join_materialized(files_with_ids, existing_ids, ["number"], "left_anti")

    extractions, projection = run_concurrently(
        spark,
        lambda: extract_incrementally(
            workspace, job_name, filter_new_tracks, audio_root, analysis
        ),
        lambda: reduction.fit_projection(read_valid_archive(workspace)),
    )
    workspace.save("audio_failures", audio.filter_failed(extractions))
    new_documents = feature_store.read().limit(0)
    if len(projection.components) == CATALOG_FEATURE_DIM:
        vectors = first_per_group(
            filter_new_tracks(audio.filter_decoded(extractions)), ["number"], ["path"]
        )
        feature_store.append(
            assign_document_ids(
                reduction.project(vectors, projection), "number", feature_store.read()
            )
        )
        new_documents = feature_store.read_part(feature_store.tags()[-1])

    version_tag = inputs.catalog_tag(workspace.version("feature_docs"), model)
    if was_up_to_date:
        clustered_table.append(
            build_clustered_catalog(new_documents, model), version_tag
        )
    else:
        clustered_table.replace(
            build_clustered_catalog(feature_store.read(), model), version_tag
        )
    cluster_lists = recommend.collect_track_lists(
        write_cluster_lists(workspace, clustered_table.read(), n)
    )

    onboarded_documents = feature_store.read().join(
        audio.filter_decoded(extractions), "path", "left_semi"
    )
    tracks = (
        clustered_table.read()
        .drop("path")
        .join(onboarded_documents.select("doc_id", "path"), "doc_id")
    )
    tracks = tracks.join(broadcast(cluster_lists), "cluster_id")
    return tracks.select("track_id", "path", "cluster_id", "sq_distance", "track_ids")
