"""Build a catalog with one valid audio vector per track from the unvalidated feature store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, when

from tonegrove.defaults import CATALOG_FEATURE_DIM
from tonegrove.functions.identifiers import new_document_id, track_number
from tonegrove.functions.vectors import all_finite, is_valid_vector
from tonegrove.models import ClusterModel
from tonegrove.operators.clustering import apply_model
from tonegrove.operators.shapes import with_column_evaluated_once
from tonegrove.skew import first_per_group, join_lookup


def filter_valid_documents(
    documents: DataFrame, width: int = CATALOG_FEATURE_DIM
) -> DataFrame:
    """Keep rows with `width` finite `audio_features` and a numeric `track_id`, cast to a number."""
    valid_df = documents.filter(is_valid_vector("audio_features", width))
    parsed_df = with_column_evaluated_once(
        valid_df, "track_id", track_number("track_id")
    )
    return parsed_df.filter("track_id IS NOT NULL")


def build_catalog(documents: DataFrame, width: int = CATALOG_FEATURE_DIM) -> DataFrame:
    """Return each track's oldest valid document as `track_id`, `doc_id` and `audio_features`."""
    valid_df = filter_valid_documents(
        documents.select("track_id", "doc_id", "audio_features"), width
    )
    return first_per_group(valid_df, ["track_id"], ["doc_id"])


def build_clustered_catalog(documents: DataFrame, model: ClusterModel) -> DataFrame:
    """Build the catalog with `scaled`, `cluster_id` and `sq_distance` instead of `audio_features`.

    Clusters are assigned before deduplication, so a job that only needs the cluster assignments
    does not shuffle vectors.
    """
    valid_df = filter_valid_documents(
        documents.select("track_id", "doc_id", "audio_features")
    )
    clustered_df = apply_model(valid_df, model).drop("audio_features")
    return first_per_group(clustered_df, ["track_id"], ["doc_id"])


def document_rejection_reason(width: int = CATALOG_FEATURE_DIM) -> Column:
    """Return a document's first validation error, or null if it is valid."""
    return (
        when(track_number("track_id").isNull(), "bad_track")
        .when(expr("audio_features IS NULL"), "no_vector")
        .when(expr(f"size(audio_features) <> {width}"), "wrong_length")
        .when(~all_finite("audio_features"), "not_finite")
    )


def audit_documents(
    documents: DataFrame, width: int = CATALOG_FEATURE_DIM
) -> DataFrame:
    """Add each document's `status`, its `track_number` and that track's `kept_doc_id`."""
    canonical_ids = (
        filter_valid_documents(documents, width)
        .groupBy(col("track_id").alias("track_number"))
        .agg(F.min("doc_id").alias("kept_doc_id"))
    )
    parsed_df = documents.withColumn("track_number", track_number("track_id"))
    dedup_status = expr("IF(doc_id = kept_doc_id, 'ok', 'duplicate')")
    joined_df = join_lookup(parsed_df, canonical_ids, ["track_number"], "left")
    return joined_df.withColumn(
        "status", coalesce(document_rejection_reason(width), dedup_status)
    )


def assign_document_ids(
    documents: DataFrame, serial: Column | str, store: DataFrame
) -> DataFrame:
    """Add a `doc_id`, derived from the unique `serial`, that is newer than every id in `store`."""
    max_doc_id = store.agg(F.max("doc_id")).first()[0]
    return documents.withColumn("doc_id", new_document_id(serial, max_doc_id))


def upsert_documents(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert valid `changes`, which must include a `doc_id`, into the catalog's documents.

    For each track, the change with the highest `line_id` is applied, and that id is returned as
    `change`. Existing documents keep their id, source and original track id `spelling`.
    """
    latest_df = first_per_group(changes, ["track_id"], [desc("line_id")])
    return (
        catalog.alias("stored")
        .join(latest_df.alias("incoming"), "track_id", "full")
        .selectExpr(
            "track_id",
            """CASE WHEN incoming.doc_id IS NULL THEN 'kept'
                WHEN stored.doc_id IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome""",
            "incoming.line_id AS change",
            "coalesce(stored.doc_id, incoming.doc_id) AS doc_id",
            "coalesce(incoming.audio_features, stored.audio_features) AS audio_features",
            "coalesce(incoming.line_id, stored.line_id) AS line_id",
            "stored.spelling",
            "stored.path",
            "stored.batch_id",
        )
    )
