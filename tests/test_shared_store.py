"""Jobs chained on a shared store read and preserve each other's output."""

import pytest

from tests.support import direct
from tests.support.compare import assert_rows_equal, check_each_dir
from tests.support.failures import stopped_at
from tests.support.odd_tables import edge_case_tables
from tests.support.tables import write_tables
from tonegrove.plans import feature_store, feature_tables, inputs, training
from tonegrove.plans.listener_recommendations import train_and_recommend_listeners
from tonegrove.plans.onboarding import onboard_new_audio
from tonegrove.sources.workspace import Workspace


@pytest.fixture
def store(out_dir):
    return write_tables(out_dir, edge_case_tables())


def test_upsert_preserves_documents_without_creating_duplicates(spark, store, output):
    def read_documents():
        all_docs_df = (
            output("feature_docs").read().union(output("superseded_documents").read())
        )
        return sorted(
            all_docs_df.select("doc_id", "track_id", "path", "batch_id").collect()
        )

    feature_tables.build_feature_table(spark, store, store)
    initial_docs = read_documents()
    feature_store.upsert_feature_store(spark, store, store)
    merged_docs = read_documents()
    assert set(initial_docs) < set(merged_docs)
    statuses = feature_store.validate_feature_documents(spark, store)
    assert statuses.filter("status = 'duplicate'").isEmpty()
    feature_tables.build_feature_table(spark, store, store)
    assert read_documents() == merged_docs


def test_saved_catalog_uses_partition_pruning_until_stale(spark, store):
    def get_physical_plan():
        cluster_df = inputs.clustered_catalog(Workspace(spark, store)).filter(
            "cluster_id = 3"
        )
        return cluster_df._jdf.queryExecution().executedPlan().toString()

    training.assign_clusters(spark, store, store)
    assert "PartitionFilters: [isnotnull(cluster_id" in get_physical_plan()
    retrained = training.kmeans_reproducible(spark, store, store, k=4)
    assert_rows_equal(
        training.cluster_members(spark, store).select(*retrained.columns), retrained
    )
    training.assign_clusters(spark, store, store)
    feature_store.append_batch_csv(spark, store, store)
    assert "PartitionFilters: []" in get_physical_plan()


def test_interrupted_retraining_keeps_previous_recommendations_readable(
    spark, store, output
):
    previous_rows = train_and_recommend_listeners(spark, store, store, k=2).collect()
    with stopped_at("listener_recommendations"):
        train_and_recommend_listeners(spark, store, store, k=1)
    assert previous_rows
    assert_rows_equal(output("listener_recommendations").read(), previous_rows)


def expected_onboarded_rows(spark, data_dir):
    """Build the expected rows by assigning each new track's projected vector with NumPy."""
    ids, points, centers = direct.load_scaled_catalog_and_centers(data_dir)
    cluster_by_track = (
        dict(zip(ids, direct.assign_clusters(points, centers))) if len(ids) else {}
    )
    vectors, rows = {}, []
    for row in sorted(feature_tables.project_new_audio(spark, data_dir).collect()):
        vectors.setdefault((row.path, row.track_id), []).append(row.score)
    scaler = inputs.saved_model(Workspace(spark, data_dir)).scaler
    for (path, track_id), vector in vectors.items():
        is_numeric = track_id.isascii() and track_id.isdigit() and len(track_id) <= 18
        if is_numeric and int(track_id) not in cluster_by_track and len(vector) == 10:
            distances = (
                ((vector - scaler.lo) / (scaler.hi - scaler.lo) - centers) ** 2
            ).sum(1)
            cluster_by_track[int(track_id)] = distances.argmin()
            rows.append((int(track_id), path, distances.argmin(), distances.min()))
    return [
        (
            *row,
            sorted(t for t in cluster_by_track if cluster_by_track[t] == row[2])[:10],
        )
        for row in rows
    ]


def test_onboarding_adds_tracks_to_clusters_and_recommendation_lists(
    spark, data_dirs, scalable_plans
):
    check_each_dir(
        data_dirs,
        lambda path: assert_rows_equal(
            onboard_new_audio(spark, path), expected_onboarded_rows(spark, path)
        ),
    )


def test_onboarding_recovers_from_interruption_and_is_idempotent(spark, store, output):
    documents = [("a", "2", [0.0] * 10), ("b", "31", None)]
    write_tables(store, {"feature_docs": documents})
    expected = expected_onboarded_rows(spark, store)
    before = training.assign_clusters(spark, store, store)
    with stopped_at("clustered_catalog"):
        onboard_new_audio(spark, store, store)
    for _ in range(2):
        assert_rows_equal(onboard_new_audio(spark, store, store), expected)
    n_added = output("feature_docs").read().count() - len(documents)
    assert n_added == len(expected) > 0
    after = output("clustered_catalog").read().select(*before.columns)
    assert before.exceptAll(after).isEmpty() and after.count() == before.count() + len(
        expected
    )
