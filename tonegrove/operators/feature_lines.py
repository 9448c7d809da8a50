"""Parse and validate raw CSV lines independently, so a malformed line cannot affect others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, rlike, struct, when

from tonegrove.functions.feature_text import (
    THREE_FIELDS_PATTERN,
    TWO_OR_THREE_FIELDS_PATTERN,
    extract_csv_field,
    parse_feature_text,
)
from tonegrove.functions.identifiers import track_number
from tonegrove.operators.catalog import document_rejection_reason
from tonegrove.operators.shapes import with_column_evaluated_once

# Header line of each file in a training export.
EXPORT_HEADER = "_id,track_id,audio features"


def _parse_lines(
    lines: DataFrame, line_pattern: str, track_id: Column, vector: Column
) -> DataFrame:
    fields = struct(track_id.alias("track_id"), vector.alias("vector"))
    is_valid = expr("parsed.track_id IS NOT NULL AND parsed.vector IS NOT NULL")
    status = (
        when(is_valid, "ok")
        .when(~rlike("line", lit(line_pattern)), "bad_line")
        .when(expr("parsed.track_id IS NULL"), "bad_track")
        .otherwise("bad_vector")
    )
    return with_column_evaluated_once(lines, "parsed", fields).select(
        *lines.columns,
        status.alias("status"),
        when(is_valid, col("parsed.track_id")).alias("track_id"),
        when(is_valid, col("parsed.vector")).alias("audio_features"),
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and, where it is 'ok', a numeric `track_id` and 32-bit `audio_features`.

    Headers and empty lines are dropped.
    """
    records = lines.filter(~col("line").isin("", EXPORT_HEADER))
    track_id = track_number(extract_csv_field("line", THREE_FIELDS_PATTERN, 2))
    vector = parse_feature_text(
        extract_csv_field("line", THREE_FIELDS_PATTERN, 3)
    ).cast("array<float>")
    return _parse_lines(records, THREE_FIELDS_PATTERN, track_id, vector)


def parse_batch_lines(lines: DataFrame, for_catalog: bool = False) -> DataFrame:
    """Add `status` and, where it is 'ok', a string `track_id` and 64-bit `audio_features`.

    A third field, the document id that some writers append, is ignored. With `for_catalog`, a
    well-formed line that fails catalog validation gets the rejection reason as its status.
    """
    track_id = nullif(
        extract_csv_field("line", TWO_OR_THREE_FIELDS_PATTERN, 1), lit("")
    )
    vector = parse_feature_text(
        extract_csv_field("line", TWO_OR_THREE_FIELDS_PATTERN, 2)
    )
    parsed = _parse_lines(lines, TWO_OR_THREE_FIELDS_PATTERN, track_id, vector)
    if not for_catalog:
        return parsed
    rejection_reason = when(col("status") == "ok", document_rejection_reason())
    return parsed.withColumn("status", coalesce(rejection_reason, "status"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and status."""
    return parsed.filter("status <> 'ok'").select(
        "line_id", "file_name", "line", "status"
    )
