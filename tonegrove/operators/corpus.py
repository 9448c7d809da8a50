"""Inspect an audio corpus using only its file paths, without decoding audio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tonegrove.functions.identifiers import (
    is_audio_path,
    track_id_from_path,
    without_leading_zeros,
)


def filter_audio_tracks(files: DataFrame) -> DataFrame:
    """Keep files with the audio extension and add their `track_id`."""
    return files.filter(is_audio_path("path")).withColumn(
        "track_id", track_id_from_path("path")
    )


def extract_folder_entries(paths: DataFrame) -> DataFrame:
    """Split paths into distinct (`folder`, `name`) entries with an `is_folder` flag."""
    is_folder_expr = "is_folder" if "is_folder" in paths.columns else "false"
    return (
        paths.selectExpr(
            "split(path, '/') AS pieces", f"{is_folder_expr} AS listed_folder"
        )
        .selectExpr("*", "posexplode(pieces) AS (depth, name)")
        .groupBy(expr("array_join(slice(pieces, 1, depth), '/') AS folder"), "name")
        .agg(expr("bool_or(listed_folder OR depth + 1 < size(pieces)) AS is_folder"))
    )


def reconcile_tracks(tracks: DataFrame, documents: DataFrame) -> DataFrame:
    """Count files and documents per track id, ignoring zero padding, and flag any missing side."""
    file_tracks = tracks.selectExpr("track_id", "true AS is_file")
    doc_tracks = documents.filter("track_id IS NOT NULL").selectExpr(
        "track_id", "false AS is_file"
    )
    status = """
        CASE WHEN n_docs = 0 THEN 'no_features' WHEN n_files = 0 THEN 'no_audio' ELSE 'both' END"""
    return (
        file_tracks.unionByName(doc_tracks)
        .groupBy(without_leading_zeros("track_id").alias("track_id"))
        .agg(
            expr("count_if(is_file) AS n_files"),
            expr("count_if(NOT is_file) AS n_docs"),
        )
        .withColumn("status", expr(status))
    )
