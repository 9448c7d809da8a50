"""CSV formats for feature vectors: training exports and headerless batch copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tonegrove.functions.feature_text import format_feature_text, restore_feature_text
from tonegrove.skew import number_rows
from tonegrove.sources.tables import Table

# Schemas of the two CSV formats.
EXPORT_SCHEMA = "_id string, track_id string, `audio features` string"
BATCH_SCHEMA = "track_id string, audio_features string"

# RFC 4180 quoting that preserves field values exactly.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_table(spark: SparkSession, path: str) -> Table:
    """Return the table for a training export, stored as CSV files with a header row each."""
    options = {**LOSSLESS_CSV_OPTIONS, "header": "true"}
    return Table(spark, path, EXPORT_SCHEMA, file_format="csv", options=options)


def to_export_rows(documents: DataFrame) -> DataFrame:
    """Convert feature documents to the training export schema."""
    vector_text = format_feature_text(col("audio_features")).alias("audio features")
    return documents.select(col("doc_id").alias("_id"), "track_id", vector_text)


def from_export_rows(export_df: DataFrame) -> DataFrame:
    """Convert `to_export_rows` output back to documents. Empty track ids are read back as null."""
    vector = restore_feature_text("audio features").alias("audio_features")
    return export_df.select(
        coalesce("_id", lit("")).alias("doc_id"), "track_id", vector
    )


def batch_table(spark: SparkSession, path: str) -> Table:
    """Return the table for a batch copy, stored as headerless CSV of track id and vector text."""
    return Table(
        spark, path, BATCH_SCHEMA, file_format="csv", options=LOSSLESS_CSV_OPTIONS
    )


def to_batch_rows(documents: DataFrame) -> DataFrame:
    """Convert feature documents to the batch copy schema."""
    vector_text = format_feature_text(col("audio_features")).alias("audio_features")
    return documents.select("track_id", vector_text)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `folder` as raw lines with the `feature_csv_lines` schema.

    `line_id` increases within each file and from older to newer files. Reading as text keeps
    large files splittable and prevents an unclosed quote from consuming subsequent lines.
    """
    lines = spark.read.text(str(folder), recursiveFileLookup=True).selectExpr(
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS row_in_task",
        "value AS line",
    )
    order_by = ["written_at", "file_name", "block_start", "row_in_task"]
    return number_rows(lines, [], order_by).selectExpr(
        "pos + 1 AS line_id", "file_name", "line"
    )
