"""Shared helpers for reading job inputs from a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tonegrove.models import ClusterModel
from tonegrove.operators.catalog import build_catalog, build_clustered_catalog
from tonegrove.operators.clustering import scale_features
from tonegrove.operators.corpus import filter_audio_tracks
from tonegrove.operators.libraries import explode_libraries
from tonegrove.runtime import materialize, spread
from tonegrove.sources.audio_tree import list_files, with_content
from tonegrove.sources.model_tables import load_cluster_model
from tonegrove.sources.tables import compute_digest
from tonegrove.sources.workspace import Workspace


def read_audio_corpus(workspace: Workspace, audio_root: str | None) -> DataFrame:
    """Read audio files from `audio_root` if provided, otherwise from the `audio_files` table."""
    if audio_root:
        return filter_audio_tracks(
            with_content(list_files(workspace.spark, audio_root), audio_root)
        )
    return filter_audio_tracks(workspace.read("audio_files"))


def read_audio_for_decoding(workspace: Workspace, audio_root: str | None) -> DataFrame:
    """Read the audio corpus with enough partitions to use every core."""
    corpus = read_audio_corpus(workspace, audio_root)
    return corpus if audio_root else spread(corpus, "path")


def saved_model(workspace: Workspace) -> ClusterModel:
    """Load the cluster model currently used for serving."""
    return load_cluster_model(workspace.read("saved_model"))


def read_catalog(workspace: Workspace) -> DataFrame:
    """Return one valid document per track from the feature store."""
    return build_catalog(workspace.read("feature_docs"))


def read_training_catalog(workspace: Workspace) -> DataFrame:
    """Return the catalog's `track_id` and `audio_features`, materialized for repeated passes."""
    return materialize(read_catalog(workspace).drop("doc_id"))


def read_scaled_catalog(
    workspace: Workspace, model: ClusterModel | None = None
) -> DataFrame:
    """Return each `track_id` and its `scaled` vector, using the saved model by default."""
    scaler = (model or saved_model(workspace)).scaler
    return scale_features(read_catalog(workspace), scaler).select("track_id", "scaled")


def catalog_tag(store_version: str | None, model: ClusterModel) -> str:
    """Build the `clustered_catalog` tag from the model digest and the feature store version."""
    model_params = (model.scaler.lo, model.scaler.hi, model.centers)
    return f"{compute_digest(*(param.tolist() for param in model_params))}-{store_version or ''}"


def clustered_catalog(
    workspace: Workspace, model: ClusterModel | None = None
) -> DataFrame:
    """Return the catalog with `scaled`, `cluster_id` and `sq_distance` columns.

    Uses the saved model by default. Reuses the persisted `clustered_catalog` if it matches the
    model and the feature store version, checking whichever of the two are available. Otherwise
    recomputes the cluster assignments from the store.
    """
    catalog_table = workspace.stored_input("clustered_catalog")
    if catalog_table.exists() and not (model or workspace.version("saved_model")):
        return catalog_table.read().drop("path")
    model = model or saved_model(workspace)
    if catalog_table.exists():
        expected_tag = catalog_tag(workspace.version("feature_docs"), model)
        if catalog_table.tags()[-1].startswith(expected_tag):
            return catalog_table.read().drop("path")
    return build_clustered_catalog(workspace.read("feature_docs"), model)


def read_track_clusters(
    workspace: Workspace, model: ClusterModel | None = None
) -> DataFrame:
    """Return `track_id` and `cluster_id`, materialized for reuse in cluster lists and lookups."""
    return materialize(
        clustered_catalog(workspace, model).select("track_id", "cluster_id")
    )


def read_library_entries(workspace: Workspace) -> DataFrame:
    """Read the `libraries` table if it exists, otherwise explode the listeners' `music` arrays."""
    libraries = workspace.stored_input("libraries")
    return (
        libraries.read()
        if libraries.exists()
        else explode_libraries(workspace.read("listeners"))
    )
