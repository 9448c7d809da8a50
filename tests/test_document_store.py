"""Test jobs that read and write document store collections through a connector."""

import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.failures import stopped_at
from tonegrove.plans import feature_tables, listener_store, training
from tonegrove.plans.listener_recommendations import recommend_in_document_store
from tonegrove.plans.listener_recommendations_sql import DOCUMENTS_WITH_RECOMMENDATIONS
from tonegrove.sources.documents import Collection
from tonegrove.sources.schemas import FEATURE_DOCS, LISTENERS


@pytest.fixture
def database(spark, tmp_path):
    """Register a fake connector (one file per document) and return its format and options."""

    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.folder = Path(options["database"], options["collection"])
            self.is_update = options.get("operationType") == "update"
            self.fields = schema.names
            self.folder.mkdir(parents=True, exist_ok=True)

        def read(self, partition):
            for file in self.folder.iterdir():
                yield tuple(map(pickle.loads(file.read_bytes()).get, self.fields))

        def write(self, rows):
            for row in rows:
                file = self.folder / f"{row.doc_id}.{uuid.uuid4()}"
                existing_doc = {}
                if self.is_update:
                    [file] = self.folder.glob(f"{row.doc_id}.*")
                    existing_doc = pickle.loads(file.read_bytes())
                file.write_bytes(pickle.dumps(existing_doc | row.asDict()))
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "made_up_database"

        def reader(self, schema):
            return FakeReaderWriter(self.options, schema)

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options, schema)

    spark.dataSource.register(FakeDataSource)
    return {
        "store_format": "made_up_database",
        "options": {"database": str(tmp_path / "db")},
    }


def test_recommendation_updates_are_idempotent_and_appear_in_snapshot(
    spark, odd_dir, database, tmp_path
):
    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in (tmp_path / "db").glob("*/*")}

    recommend_in_document_store(spark, odd_dir, **database)
    first_run_mtimes = get_file_mtimes()
    recommend_in_document_store(spark, "no tables here", **database)
    assert get_file_mtimes() == first_run_mtimes
    source = Collection.named("listeners", LISTENERS, "unused", **database)
    snapshot_df = listener_store.snapshot_listener_documents(
        spark, "unused", source=source
    )
    assert_matches_sql(snapshot_df, odd_dir, DOCUMENTS_WITH_RECOMMENDATIONS)


def test_rerun_after_crash_does_not_duplicate_documents(spark, odd_dir, out_dir):
    with stopped_at("saved_model"):
        recommend_in_document_store(spark, odd_dir, out_dir, k=1)
    updated_df = recommend_in_document_store(spark, odd_dir, out_dir)
    assert_matches_sql(updated_df, odd_dir, DOCUMENTS_WITH_RECOMMENDATIONS)
    features_df = Collection(FEATURE_DOCS, f"{out_dir}/collections/features").read(
        spark
    )
    assert_matches_sql(features_df, odd_dir, "FROM feature_docs", 0.0)


def test_feature_collection_is_built_idempotently_and_used_for_training(
    spark, odd_dir, out_dir, database
):
    collection = Collection.named("features", FEATURE_DOCS, "unused", **database)
    for _ in range(2):
        scores_df = feature_tables.build_feature_table(
            spark, odd_dir, out_dir, target=collection
        )
    assert collection.read(spark).count() == scores_df.filter("dim = 0").count()
    assignments_df = training.train_catalog(spark, "unused", source=collection, k=1)
    assert_rows_equal(assignments_df, training.train_catalog(spark, out_dir, k=1))
