"""Streaming behaviour with interrupted micro-batches, restarts and late-arriving rows."""

import pickle
import uuid
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.odd_tables import empty_tables
from tests.support.tables import append_parquet_file, write_tables
from tonegrove.streaming import activity, catalog


def write_tables_except(data_dir, excluded_table, tables):
    return write_tables(
        data_dir,
        {name: rows for name, rows in tables.items() if name != excluded_table},
    )


def test_single_file_is_replayed_exactly_once_across_micro_batches(
    spark, odd_dir, out_dir, output
):
    for _ in range(2):
        activity.decode_activity(spark, odd_dir, out_dir)
    assert len(output("decoded_plays").tags()) == 3
    sql = """SELECT DISTINCT * FROM play_messages
             WHERE TRY(decode(msg_key)) IS NULL OR TRY(decode(msg_value)) IS NULL"""
    rejected = output("rejected_messages/decode_activity").read()
    assert_matches_sql(rejected.drop("status"), odd_dir, sql)


def test_cluster_list_is_refilled_when_older_document_reassigns_track(
    spark, tmp_path, out_dir
):
    [(_, _, _, centers)] = empty_tables()["saved_model"]
    cluster_0_vector, cluster_1_vector = (
        [6 * x - 3 for x in center] for center in centers[:2]
    )
    data_dir = write_tables_except(tmp_path, "feature_docs", empty_tables())
    append_parquet_file(
        data_dir,
        "feature_docs",
        [(f"b{n}", str(n), cluster_0_vector) for n in range(12)],
    )
    catalog.stream_catalog_updates(spark, data_dir, out_dir)
    append_parquet_file(
        data_dir,
        "feature_docs",
        [("a", "0", cluster_1_vector), ("c", "1", cluster_1_vector)],
    )
    expected = [(0, n, n, 11) for n in range(1, 11)] + [(1, 1, 0, 1)]
    assert_rows_equal(
        catalog.stream_catalog_updates(spark, data_dir, out_dir), expected
    )
