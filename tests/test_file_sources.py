"""Tests for reading and writing directories of audio, CSV and JSON files."""

import csv
import json
import os
from itertools import product
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.support.failures import stopped_at
from tests.support.odd_tables import edge_case_tables
from tests.support.tables import read_rows, write_tables
from tonegrove.plans import (
    corpus,
    corpus_sql,
    extraction,
    feature_store,
    feature_store_sql,
)
from tonegrove.plans.listener_store import snapshot_listener_documents
from tonegrove.plans.listener_store_sql import LISTENER_DOCUMENTS
from tonegrove.sources.documents import Collection
from tonegrove.streaming.catalog import stream_audio_features


def write_file(path, content, written_at=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    if written_at:
        os.utime(path, (written_at, written_at))


@pytest.fixture(scope="module")
def audio_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("tree") / "my music"
    for path, _, _, content in edge_case_tables()["audio_files"]:
        if path != "other" and content is not None:
            write_file(root / path, content)
    return str(root)


def write_csv_folder(root, data_dir, csv_type):
    """Split the CSV lines of one type into two files, with the older file sorting last by name."""
    rows = sorted(
        read_rows(data_dir, "feature_csv_lines"), key=lambda row: row["line_id"]
    )
    lines = [
        f"{row['line']}\n"
        for row in rows
        if row["file_name"].startswith(f"{csv_type}/")
    ]
    write_file(root / csv_type / "z.csv", "".join(lines[:25]).encode(), 1_000_000)
    write_file(
        root / csv_type / "more" / "a.csv", "".join(lines[25:]).encode(), 2_000_000
    )
    return str(root / csv_type)


def test_directory_scan_matches_table_with_hidden_empty_and_unreadable_files(
    spark, odd_dir, audio_root
):
    unreadable_path = Path(audio_root, "bad/unreadable.mp3")
    write_file(unreadable_path, b"gone between listing and reading")
    scanned_df = corpus.scan_audio_files(
        spark, "unused", audio_root=f"file://{audio_root}"
    )
    unreadable_path.unlink()
    assert_matches_sql(scanned_df, odd_dir, corpus_sql.AUDIO_TRACKS)


def test_directory_extraction_matches_table(
    spark, odd_dir, audio_root, out_dir, output
):
    features_df = extraction.extract_audio_features(
        spark, "unused", out_dir, audio_root=audio_root
    )
    assert_rows_equal(
        features_df, extraction.extract_audio_features(spark, odd_dir), 0.0
    )
    failures_df = extraction.quarantine_audio_failures(spark, odd_dir)
    assert_rows_equal(
        output("audio_failures").read(), failures_df.filter("reason <> 'unreadable'")
    )


def test_folder_listing_is_not_recursive(spark, audio_root):
    listing_df = corpus.list_catalog_folders(
        spark, "unused", folder=f"{audio_root}/other"
    )
    assert_rows_equal(
        listing_df,
        [("", "1.MP3", False), ("", "1.mp3.tmp", False), ("", "1.mp3", True)],
    )


def test_sample_output_is_readable_as_corpus(spark, odd_dir, audio_root, out_dir):
    sample_df = corpus.sample_tracks(
        spark, "unused", out_dir, fraction=0.5, audio_root=audio_root
    )
    full_df = corpus.scan_audio_files(spark, odd_dir)
    assert 0 < sample_df.count() < full_df.count()
    assert_rows_equal(
        corpus.scan_audio_files(spark, out_dir),
        full_df.join(sample_df, "path", "left_semi"),
    )
    with pytest.raises(ValueError, match="own out_dir"):
        corpus.sample_tracks(spark, out_dir, out_dir)


def test_stream_extracts_files_once_regardless_of_age(
    spark, odd_dir, tmp_path, out_dir, output
):
    content_by_path = {
        row["path"]: row["content"] for row in read_rows(odd_dir, "audio_files")
    }
    root = tmp_path / "new music"
    paths = ["31.mp3", "a/🎵 100%.mp3", "bad/cut.mp3"]
    write_file(root / paths[0], content_by_path[paths[0]])
    with stopped_at("audio_vectors", after=True):
        stream_audio_features(spark, "unused", out_dir, audio_root=str(root))
    for path in paths[1:]:
        write_file(root / path, content_by_path[path], written_at=1_000_000)
    streamed_df = stream_audio_features(spark, "unused", out_dir, audio_root=str(root))
    batch_rows = extraction.extract_audio_features(spark, odd_dir).collect()
    assert_rows_equal(streamed_df, [row for row in batch_rows if row.path in paths])
    assert_rows_equal(
        output("audio_failures").read().select("path"), [("bad/cut.mp3",)]
    )


def test_stream_matches_batch_for_hidden_and_empty_files(
    spark, odd_dir, tmp_path, out_dir, output
):
    [content] = [
        row["content"]
        for row in read_rows(odd_dir, "audio_files")
        if row["path"] == "31.mp3"
    ]
    root = tmp_path / "music"
    paths = ["1.mp3", "_2.mp3", ".3.mp3", "_in/4.mp3"]
    for path in paths:
        write_file(root / path, content)
    write_file(root / "5.mp3", b"")
    streamed_df = stream_audio_features(spark, "unused", out_dir, audio_root=str(root))
    assert {row.path for row in streamed_df.collect()} == set(paths)
    assert_rows_equal(
        output("audio_failures").read().select("path", "reason"), [("5.mp3", "empty")]
    )
    for path in ("1.mp3", "5.mp3"):
        write_file(root / path, content, written_at=1_000_000)
    streamed_df = stream_audio_features(spark, "unused", out_dir, audio_root=str(root))
    assert_rows_equal(
        streamed_df,
        extraction.extract_audio_features(spark, "unused", audio_root=str(root)),
    )


def test_parsed_export_files_match_table(spark, odd_dir, tmp_path, out_dir, output):
    csv_dir = write_csv_folder(tmp_path, odd_dir, "export")
    parsed_df = feature_store.read_features_csv(
        spark, "unused", out_dir, csv_dir=csv_dir
    )
    lines = sorted(parsed_df.collect())
    expected = sorted(fetch_sql_rows(odd_dir, feature_store_sql.EXPORT_LINES))
    assert_rows_equal(
        *([(i, *row[1:]) for i, row in enumerate(rows)] for rows in (lines, expected))
    )
    rejected_df = output("rejected_lines").read()
    assert_rows_equal(
        rejected_df.select("line_id", "status"),
        [r[:2] for r in lines if r.status != "ok"],
    )
    assert rejected_df.filter("line = ',,'").first().status == "bad_track"


def test_batch_append_is_idempotent_per_load_and_writes_only_new_rows(
    spark, odd_dir, tmp_path, out_dir, output
):
    options = {
        "csv_dir": write_csv_folder(tmp_path, odd_dir, "batch"),
        "load_id": "monday",
    }
    for _ in range(2):
        store_df = feature_store.append_batch_csv(spark, odd_dir, out_dir, **options)
    expected_sql = (
        f"SELECT * EXCLUDE (line_id) FROM ({feature_store_sql.APPENDED_STORE})"
    )
    existing_id_expr = "IF(line_id IS NULL, doc_id, NULL) AS doc_id"
    assert_matches_sql(
        store_df.selectExpr(existing_id_expr, "track_id", "audio_features"),
        odd_dir,
        expected_sql,
    )
    assert (
        output("feature_docs").read_part("monday").filter("line_id IS NULL").isEmpty()
    )


def test_upsert_recovers_from_failure_and_is_idempotent(spark, odd_dir, tmp_path):
    data_dir = write_tables(tmp_path, edge_case_tables())
    options = {"csv_dir": write_csv_folder(tmp_path, odd_dir, "batch")}
    expected_sql = (
        f"SELECT track_id, audio_features FROM ({feature_store_sql.MERGED_STORE})"
    )
    with stopped_at("feature_docs"):
        feature_store.upsert_feature_store(spark, data_dir, data_dir, **options)
    for _ in range(2):
        merged_df = feature_store.upsert_feature_store(
            spark, data_dir, data_dir, **options
        )
        assert_matches_sql(
            merged_df.select("track_id", "audio_features"), odd_dir, expected_sql
        )
    assert merged_df.filter("outcome = 'inserted'").isEmpty()


def test_export_overwrites_previous_output_with_standard_csv(
    spark, sample_dir, odd_dir, out_dir
):
    feature_store.export_documents_csv(spark, sample_dir, out_dir)
    exported_df = feature_store.export_documents_csv(spark, odd_dir, out_dir)
    assert_matches_sql(exported_df, odd_dir, feature_store_sql.EXPORTED_DOCUMENTS, 0.0)
    [csv_path] = Path(out_dir, "feature_export").glob("00000002.*/*.csv")
    with csv_path.open(newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["_id", "track_id", "audio features"]
    expected_ids = fetch_sql_rows(
        odd_dir, "SELECT doc_id, coalesce(track_id, '') FROM feature_docs"
    )
    assert_rows_equal([record[:2] for record in records], expected_ids)


def test_export_preserves_special_character_combinations(spark, tmp_path):
    track_ids = map("".join, product('",\\\n\r\t \0#\ufeff', repeat=3))
    documents = [(str(i), track_id, [0.1]) for i, track_id in enumerate(track_ids)]
    data_dir = write_tables(tmp_path, {"feature_docs": documents})
    assert_rows_equal(
        feature_store.export_documents_csv(spark, data_dir), documents, 0.0
    )


def test_snapshot_omits_null_fields_and_accepts_writer_options(spark, odd_dir, out_dir):
    snapshot_listener_documents(spark, odd_dir, out_dir)
    [json_path] = Path(out_dir, "listener_dump").glob("*/*.json")
    documents = [json.loads(line) for line in json_path.read_bytes().splitlines()]
    assert {"doc_id", "email"} in [document.keys() for document in documents]
    gzip_df = snapshot_listener_documents(
        spark, odd_dir, out_dir, options={"compression": "gzip"}
    )
    assert all(name.endswith(".json.gz") for name in gzip_df.inputFiles())
    assert_matches_sql(gzip_df, odd_dir, LISTENER_DOCUMENTS)


def test_collection_append_does_not_deduplicate(spark, tmp_path):
    documents_df = spark.range(2).selectExpr("id")
    file_collection = Collection("id bigint, absent string", str(tmp_path / "folder"))
    connector_collection = Collection(
        file_collection.schema, None, "orc", {"path": str(tmp_path / "connector")}
    )
    for collection in (file_collection, connector_collection):
        collection.append(documents_df)
        collection.append(documents_df)
        assert_rows_equal(collection.read(spark), [(0, None), (1, None)] * 2)
    with pytest.raises(ValueError, match="never emptied"):
        connector_collection.replace(documents_df)
