"""Tests that streams ingest all input, regardless of the source's initial state or writer."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import START, empty_tables, edge_case_tables
from tests.support.tables import append_parquet_file, write_tables
from tonegrove.operators.recommend import get_top_tracks
from tonegrove.plans import feature_store, feature_tables, training
from tonegrove.sources.workspace import Workspace
from tonegrove.streaming import activity, catalog


def plays(*offsets):
    return [(offset, 0, START, b"a", b"x") for offset in offsets]


@contextmanager
def running(spark, job, *arguments):
    """Run a streaming job in the background on a one-second trigger and yield a polling helper."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done(), future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.3)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, *arguments, every="1 second")
        try:
            wait_until(lambda: spark.streams.active)
            yield wait_until
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()


@pytest.mark.parametrize("n_files", range(4))
def test_ingests_new_file_for_any_initial_file_count(
    spark, tmp_path, out_dir, output, n_files
):
    (tmp_path / "play_messages.parquet").mkdir()
    for offset in range(n_files):
        append_parquet_file(tmp_path, "play_messages", plays(offset))
    with running(spark, activity.decode_activity, str(tmp_path), out_dir) as wait_until:
        append_parquet_file(tmp_path, "play_messages", plays(9))
        wait_until(lambda: output("decoded_plays").read().count() == n_files + 1)


def test_single_file_source_is_reprocessed_on_rewrite_and_rejects_interval_trigger(
    spark, tmp_path, out_dir
):
    for n_records in (3, 6):
        data_dir = write_tables(tmp_path, {"play_messages": plays(*range(n_records))})
        assert activity.decode_activity(spark, data_dir, out_dir).count() == n_records
    with pytest.raises(ValueError, match="single file"):
        activity.decode_activity(spark, data_dir, every="1 second")


def test_catalog_stream_reflects_batch_writes_to_feature_store(spark, tmp_path):
    data_dir = write_tables(tmp_path, edge_case_tables())
    for job in (
        feature_store.append_batch_csv,
        feature_tables.build_feature_table_global,
    ):
        job(spark, data_dir, data_dir)
        assigned_df = training.assign_clusters(spark, data_dir)
        expected_df = get_top_tracks(assigned_df).join(
            assigned_df.groupBy("cluster_id").count(), "cluster_id"
        )
        cluster_lists_df = catalog.stream_catalog_updates(spark, data_dir, data_dir)
        assert_rows_equal(
            cluster_lists_df,
            expected_df.select("cluster_id", "rank", "track_id", "count"),
        )


def test_running_catalog_stream_reflects_appends_and_overwrites(spark, out_dir, output):
    def create_documents(*track_ids):
        rows = [(track_id, track_id, [0.0] * 10) for track_id in track_ids]
        return spark.createDataFrame(
            rows, ["doc_id", "track_id", "audio_features"]
        ).coalesce(1)

    def read_listed_track_ids():
        return {row.track_id for row in output("cluster_lists").read().collect()}

    write_tables(out_dir, {"saved_model": empty_tables()["saved_model"]})
    store = Workspace(spark, out_dir, out_dir).table("feature_docs")
    store.replace(create_documents("1"))
    with running(spark, catalog.stream_catalog_updates, out_dir, out_dir) as wait_until:
        store.append(create_documents("2"))
        wait_until(lambda: read_listed_track_ids() == {1, 2})
        store.replace(create_documents("3"))
        wait_until(lambda: read_listed_track_ids() == {3})
