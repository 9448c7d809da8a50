"""Encode and decode plays and recommendations as UTF-8 topic records keyed by email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tonegrove.skew import first_per_group

# Schema of a recommendation message's JSON value: the source play and the recommended tracks.
ANSWER_SCHEMA = (
    "msg_partition int, msg_offset bigint, seed_id bigint, track_ids array<bigint>"
)


def encode_plays(plays: DataFrame) -> DataFrame:
    """Encode each play as a record. File-based topics have no broker, so seq is also the offset."""
    return plays.selectExpr(
        "seq AS msg_offset",
        "0 AS msg_partition",
        "acted_at AS sent_at",
        "binary(email) AS msg_key",
        "binary(song) AS msg_value",
        "seq",
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add each record's `status` and, where it is 'ok', its `email` and `song`."""
    status = """
        CASE WHEN msg_key IS NULL THEN 'null_key'
             WHEN NOT is_valid_utf8(string(msg_key)) THEN 'bad_key'
             WHEN msg_value IS NULL THEN 'null_value'
             WHEN NOT is_valid_utf8(string(msg_value)) THEN 'bad_value'
             ELSE 'ok' END AS status"""
    return records.selectExpr("*", status).selectExpr(
        "*",
        "IF(status = 'ok', string(msg_key), NULL) AS email",
        "IF(status = 'ok', string(msg_value), NULL) AS song",
    )


def filter_valid_plays(decoded: DataFrame) -> DataFrame:
    """Return valid records with their decoded `email` and `song`."""
    columns = ["msg_partition", "msg_offset", "email", "song", "sent_at"]
    return decoded.filter("status = 'ok'").select(*columns)


def filter_invalid_records(decoded: DataFrame) -> DataFrame:
    """Return invalid records with their raw bytes and error status."""
    columns = [
        "msg_partition",
        "msg_offset",
        "msg_key",
        "msg_value",
        "sent_at",
        "status",
    ]
    return decoded.filter("status <> 'ok'").select(*columns)


def with_latest_play(listeners: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the listeners found in `plays`, with updated `play_offset` and `play_partition`.

    `song` comes from their latest play in `plays`, and `is_newer` flags whether that play is past
    the previously recorded position.
    """
    latest = first_per_group(
        plays, ["email"], [desc("msg_offset"), desc("msg_partition")]
    )
    is_newer = expr("""play_offset IS NULL OR msg_offset > play_offset
           OR (msg_offset = play_offset AND msg_partition > play_partition)""")
    position_updates = {
        "play_offset": expr("IF(is_newer, msg_offset, play_offset)"),
        "play_partition": expr("IF(is_newer, msg_partition, play_partition)"),
    }
    joined = listeners.join(latest, "email").withColumn("is_newer", is_newer)
    return joined.withColumns(position_updates).select(
        *listeners.columns, "song", "is_newer"
    )


def encode_answers(recommendations: DataFrame) -> DataFrame:
    """Encode each play's recommendations as one JSON message, keyed by email."""
    return recommendations.selectExpr(
        "msg_offset",
        "msg_partition",
        "sent_at",
        "binary(email) AS msg_key",
        "binary(to_json(struct(msg_partition, msg_offset, seed_id, track_ids))) AS msg_value",
    )


def decode_answers(records: DataFrame) -> DataFrame:
    """Decode messages produced by `encode_answers`, using only their keys and values."""
    payload = f"from_json(string(msg_value), '{ANSWER_SCHEMA}') AS answer"
    return records.selectExpr("string(msg_key) AS email", payload).select(
        "answer.msg_partition",
        "answer.msg_offset",
        "email",
        "answer.seed_id",
        "answer.track_ids",
    )
