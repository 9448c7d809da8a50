"""Tests against a small store with hand-computed expected results.

Each catalog vector repeats one value ten times. The saved model puts tracks 1 to 3 in cluster 0 and
tracks 4 and 5 in cluster 1. Ann owns 1 and (by file name) 4; Bo owns 2, 4 and the unknown track 9.
"""

import hashlib

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import START
from tests.support.tables import write_tables
from tonegrove.plans import (
    archive,
    listener_recommendations,
    model_reports,
    play_history,
    training,
)

VALUES = {1: 0.0, 2: 1.0, 3: 4.0, 4: 6.0, 5: 7.0}
CY_EMAIL = "cy@example.org"


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    actions = [
        (10, "ann", 3),
        (10, "ann", 3),
        (11, "bo", 3),
        (12, "bo", 1),
        (13, "bo", 1),
    ]
    actions += [(14, CY_EMAIL, 2), (30, CY_EMAIL, 5)]
    requests = [
        (5, "ann"),
        (15, "ann"),
        (16, CY_EMAIL),
        (25, CY_EMAIL),
        (35, CY_EMAIL),
        (36, None),
    ]
    tables = {
        "saved_model": [("m", [0.0] * 10, [10.0] * 10, [[0.0] * 10, [1.0] * 10])],
        "feature_docs": [
            (str(track), str(track), [x] * 10) for track, x in VALUES.items()
        ],
        "listeners": [
            ("1", "ann", None, None, ["Song 1", "000004.mp3"], ["Rock"], None),
            (
                "2",
                "bo",
                None,
                None,
                ["Song 2", "Song 4", "Song 9"],
                ["Rock", "Pop"],
                None,
            ),
        ],
        "library_actions": [
            (seq, START, email, "play", f"Song {n}") for seq, email, n in actions
        ],
        # Dummy password for testing only.
        "signups": [(20, START, "Cy", CY_EMAIL, "1990", "made-up-secret")],
        "genre_changes": [(seq, START, email, []) for seq, email in requests],
        "feature_csv_lines": [
            (n, "export/a.csv", f'x,{n},"{[n] * 10}"') for n in (2, 12)
        ],
        "raw_features": [
            (n, str(n), [x] * 15) for n, x in enumerate([0.0, 6.0, 8.0, 14.0])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def test_recommends_cluster_tracks_excluding_owned_tracks(spark, store):
    job = listener_recommendations.recommend_for_listeners
    ann_rows = [("ann", 2, 0), ("ann", 3, 0)]
    bo_rows = [("bo", 1, 0), ("bo", 3, 0), ("bo", 5, 1)]
    assert_rows_equal(job(spark, store), ann_rows + bo_rows)
    assert_rows_equal(
        job(spark, store, emails=["ann", "nobody"], style="any"),
        [*ann_rows, ("ann", 5, 1)],
    )


def test_requests_use_point_in_time_listener_state(spark, store):
    job = listener_recommendations.answer_listener_requests
    expected = [
        (5, "ann", "ok", [2, 3]),
        (15, "ann", "ok", [2]),
        (16, CY_EMAIL, "unknown", None),
    ]
    expected += [
        (25, CY_EMAIL, "ok", []),
        (35, CY_EMAIL, "ok", [4]),
        (36, None, "signed_out", None),
    ]
    assert_rows_equal(job(spark, store), expected)
    assert_rows_equal(job(spark, store, emails=["bo"]), [(None, "bo", "ok", [5])])


def test_retraining_reassigns_track_3_to_cluster_1(spark, store):
    # The centers start at 0 and 1, move to 0 and 4.5, and converge at 0.5 and 17/3.
    retrained = listener_recommendations.train_and_recommend_listeners(
        spark, store, k=2
    )
    expected = [("ann", 2, 0), ("bo", 1, 0), ("bo", 3, 1), ("bo", 5, 1)]
    assert_rows_equal(retrained, [(*row, f"00000{row[1]}.mp3") for row in expected])
    migrations = model_reports.retrain_migration(spark, store, k=2)
    migrations = migrations.select("old_cluster_id", "new_cluster_id", "n_tracks")
    assert_rows_equal(migrations, [(0, 0, 2), (0, 1, 1), (1, 1, 2)])


def test_coverage_affinity_and_popularity(spark, store):
    coverage = listener_recommendations.recommendation_coverage(spark, store)
    assert_rows_equal(coverage, [(0, 3, 4, 2, 3, 1.0), (1, 2, 1, 1, 1, 0.5)])
    affinity = listener_recommendations.genre_cluster_affinity(spark, store)
    listener_counts = {"Rock": 2, "Pop": 1}
    assert_rows_equal(
        affinity,
        [
            (g, cluster, n, n, 0.5, 1.0)
            for g, n in listener_counts.items()
            for cluster in (0, 1)
        ],
    )
    expected = [(0, 1, 3, 2, 2), (0, 2, 1, 1, 2), (0, 3, 2, 1, 1), (1, 1, 5, 1, 1)]
    assert_rows_equal(play_history.popular_in_cluster(spark, store), expected)


def test_predict_clusters_assigns_vectors_and_flags_out_of_range(spark, store):
    assert_rows_equal(
        training.predict_clusters(spark, store),
        [(2, 2, 0, 0.4, False), (12, 12, 1, 0.4, True)],
    )


def test_two_track_sample_sets_scaler_range_and_midpoint_center(spark, store):
    track_by_hash = {
        int(hashlib.md5(f"1:00000{n}".encode()).hexdigest()[:8], 16): n for n in VALUES
    }
    sampled_tracks = [
        track_by_hash[hash_value] for hash_value in sorted(track_by_hash)[:2]
    ]
    low, high = sorted(VALUES[track] for track in sampled_tracks)
    trained = training.train_on_sample(
        spark, store, fraction=sorted(track_by_hash)[2] / 2**32, k=1
    )
    errors = {n: 10 * ((x - low) / (high - low) - 0.5) ** 2 for n, x in VALUES.items()}
    assert_rows_equal(
        trained,
        [(track, track in sampled_tracks, 0, errors[track]) for track in VALUES],
    )


def test_batch_means_drift_in_opposite_directions_from_archive_mean(spark, store):
    # The archive has mean 7 and stddev 5; its two batches have means 3 and 11 and stddev 3.
    drift = archive.batch_fit_drift(spark, store, batch_size=2).filter("dim = 0")
    assert_rows_equal(drift, [(0, 0, 2, 0, 1, -0.8, 0.6), (1, 0, 2, 2, 3, 0.8, 0.6)])
