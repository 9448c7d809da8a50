"""Inventory jobs for an audio corpus: the `audio_files` table or the `audio_root` directory tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonegrove.defaults import SEED
from tonegrove.functions.identifiers import in_sample, parent_folder
from tonegrove.operators.corpus import (
    filter_audio_tracks,
    extract_folder_entries,
    reconcile_tracks,
)
from tonegrove.plans import inputs
from tonegrove.sources.audio_tree import list_folder
from tonegrove.sources.workspace import Workspace


def scan_audio_files(
    spark: SparkSession, data_dir: str, *, audio_root: str | None = None
) -> DataFrame:
    """List every '.mp3' file with its track id, including unreadable files."""
    return inputs.read_audio_corpus(Workspace(spark, data_dir), audio_root).select(
        "path",
        parent_folder("path").alias("folder"),
        "track_id",
        expr("bigint(length(content)) AS n_bytes"),
    )


def list_catalog_folders(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List the direct children of each corpus folder, or of one `folder` on the filesystem.

    No entries are filtered out, and no file content is read.
    """
    if folder:
        return extract_folder_entries(list_folder(spark, folder))
    return extract_folder_entries(Workspace(spark, data_dir).read("audio_files"))


def sample_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = SEED,
    audio_root: str | None = None,
) -> DataFrame:
    """Sample the corpus deterministically by track id, keeping a track's files together.

    Writes the sample as `audio_files`, so `out_dir` can be used as the `data_dir` of other jobs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if workspace.in_place and not audio_root:
        raise ValueError(
            "A sample needs its own out_dir; here it would hide the whole corpus."
        )
    sampled = inputs.read_audio_corpus(workspace, audio_root).filter(
        in_sample("track_id", fraction, seed)
    )
    written = workspace.save("audio_files", sampled)
    return filter_audio_tracks(written).select("path", "track_id", "size_bytes")


def reconcile_audio_and_features(
    spark: SparkSession, data_dir: str, *, audio_root: str | None = None
) -> DataFrame:
    """Report which tracks are missing features, are missing audio or have duplicates."""
    workspace = Workspace(spark, data_dir)
    return reconcile_tracks(
        inputs.read_audio_corpus(workspace, audio_root), workspace.read("feature_docs")
    )
