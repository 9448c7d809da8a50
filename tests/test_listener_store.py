"""Tests for listener store updates against a sequential replay of the event logs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.support.failures import stopped_at
from tests.support.odd_tables import SHARED_EMAIL, START, edge_case_tables
from tests.support.tables import read_rows, write_tables
from tonegrove.plans import listener_store, listener_store_sql
from tonegrove.streaming.activity_sql import PUBLISHED_PLAYS

DOCUMENT_COLUMNS = [
    "doc_id",
    "email",
    "name",
    "birthday",
    "music",
    "genres",
    "recommendations",
]


def replay_logs_sequentially(data_dir):
    """Apply all events in order and return each listener's library, genres and recommendations."""
    listeners = {}
    for row in sorted(read_rows(data_dir, "listeners"), key=lambda row: row["doc_id"]):
        listeners.setdefault(row["email"], {**row, "music": row["music"] or []})
    statuses = fetch_sql_rows(data_dir, listener_store_sql.SIGNUP_STATUSES)
    accepted_seqs = {seq for seq, _, status in statuses if status == "accepted"}
    logs = ("signups", "genre_changes", "library_actions")
    events = {row["seq"]: row for log in logs for row in read_rows(data_dir, log)}
    for seq, event in sorted(events.items()):
        listener = listeners.get(event["email"] or None)
        if seq in accepted_seqs:
            listeners[event["email"]] = {
                "music": [],
                "genres": [],
                "recommendations": None,
            }
        elif listener and "genres" in event:
            listener["genres"] = event["genres"]
        elif listener and event.get("song") is not None:
            is_new_song = event["song"] not in listener["music"]
            if event["kind"] == "add" or (event["kind"] == "play" and is_new_song):
                listener["music"].append(event["song"])
    return listeners


def assert_store_matches_replay(output, data_dir):
    listeners = replay_logs_sequentially(data_dir)
    expected_entries = [
        (email, *entry)
        for email in listeners
        for entry in enumerate(listeners[email]["music"])
    ]
    assert_rows_equal(
        output("libraries").read().select("email", "pos", "song"), expected_entries
    )
    documents_df = (
        output("listeners").read().filter("name IS DISTINCT FROM 'Later copy'")
    )
    expected_fields = [
        (email, doc["genres"], doc["recommendations"])
        for email, doc in listeners.items()
    ]
    assert_rows_equal(
        documents_df.select("email", "genres", "recommendations"), expected_fields
    )


def test_interleaved_play_and_add_events_apply_in_order(spark, tmp_path):
    actions = [("play", "a"), ("add", "a"), ("add", "b"), ("play", "b"), ("play", "x")]
    tables = {
        "listeners": [("1", SHARED_EMAIL, None, None, ["x", None, "x"], None, None)],
        "library_actions": [
            (seq, START, SHARED_EMAIL, *action) for seq, action in enumerate(actions)
        ],
    }
    library_df = listener_store.replay_library(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        library_df.select("pos", "song"), enumerate(["x", None, "x", "a", "a", "b"])
    )


@pytest.mark.parametrize("table", ["listeners", "libraries"])
def test_in_place_replay_recovers_from_failure_between_writes(
    spark, out_dir, output, table
):
    write_tables(out_dir, edge_case_tables())
    with stopped_at(table):
        listener_store.replay_listener_store(spark, out_dir, out_dir)
    listener_store.replay_listener_store(spark, out_dir, out_dir)
    assert_store_matches_replay(output, out_dir)
    rejected_sql = (
        f"FROM ({listener_store_sql.SIGNUP_STATUSES}) WHERE status <> 'accepted'"
    )
    rejected_df = output("rejected_signups").read().select("seq", "email", "status")
    assert_matches_sql(rejected_df, out_dir, rejected_sql)


def test_replay_applies_new_events_to_existing_store(spark, out_dir, output):
    tables = edge_case_tables()
    logs = ("signups", "genre_changes", "library_actions")
    initial_logs = {log: [row for row in tables[log] if row[0] < 4e11] for log in logs}
    for input_tables in ({**tables, **initial_logs}, tables):
        listener_store.replay_listener_store(
            spark, write_tables(out_dir, input_tables), out_dir
        )
    assert_store_matches_replay(output, out_dir)


def test_registration_is_idempotent_and_keeps_existing_documents(
    spark, odd_dir, out_dir, output
):
    write_tables(out_dir, edge_case_tables())
    first_df, second_df = (
        listener_store.register_listeners(spark, out_dir, out_dir) for _ in range(2)
    )
    assert second_df.filter("is_new").isEmpty()
    documents_df = output("listeners").read()
    imported_df = documents_df.filter("signup_seq IS NULL").select(*DOCUMENT_COLUMNS)
    assert_matches_sql(imported_df, odd_dir, "FROM listeners")
    inserted_df = documents_df.filter("signup_seq IS NOT NULL").select(
        "email", "music", "genres"
    )
    assert_rows_equal(
        inserted_df,
        [(row.email, [], []) for row in first_df.filter("is_new").collect()],
    )
