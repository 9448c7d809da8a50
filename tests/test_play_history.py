"""Tests for audience estimates against exact counts and recommendations against held-out plays."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import pytest

from tests.support import direct
from tests.support.compare import assert_rows_equal, check_each_dir, fetch_sql_rows
from tests.support.odd_tables import edge_case_tables
from tests.support.tables import write_tables
from tonegrove.operators import history
from tonegrove.plans import play_history
from tonegrove.plans.inputs_sql import SONG_TRACK_ID

CUTOFF = datetime(2024, 4, 15)
PLAYS_SQL = f"""(SELECT *, {SONG_TRACK_ID} AS track_id FROM library_actions
             WHERE kind = 'play' AND email <> '' AND track_id IS NOT NULL)"""


def histories_and_targets(data_dir):
    catalog = set(direct.load_catalog(data_dir)[0])
    histories = defaultdict(set)
    targets = set()
    first_plays_sql = (
        f"SELECT email, track_id, min(acted_at) FROM {PLAYS_SQL} GROUP BY ALL"
    )
    for email, track, first_played_at in fetch_sql_rows(data_dir, first_plays_sql):
        if track in catalog and first_played_at < CUTOFF:
            histories[email].add(track)
        elif track in catalog:
            targets.add((email, track))
    return catalog, histories, targets


def test_audience_counts_are_within_tolerance_and_timestamps_exact(
    spark, data_dirs, large_dir
):
    def check(data_dir):
        select_list = "track_id, count(DISTINCT email), min(acted_at), max(acted_at)"
        exact = fetch_sql_rows(
            data_dir, f"SELECT {select_list} FROM {PLAYS_SQL} GROUP BY 1 ORDER BY 1"
        )
        estimated = sorted(
            play_history.approximate_track_audience(spark, data_dir).collect()
        )
        for (track, n_emails, *timestamps), row in zip(exact, estimated, strict=True):
            assert [row[0], *row[2:]] == [track, *timestamps]
            assert abs(row.n_emails - n_emails) <= 0.06 * n_emails

    check_each_dir([*data_dirs, large_dir], check)


def test_model_returns_complete_lists_and_beats_popularity_baseline(
    spark, data_dirs, large_dir, out_dir, output
):
    input_dirs = [*data_dirs, large_dir]

    def check(data_dir):
        run_id = input_dirs.index(data_dir)
        rows = play_history.learn_from_play_history(
            spark, data_dir, f"{out_dir}/{run_id}"
        ).collect()
        catalog, histories, targets = histories_and_targets(data_dir)
        lengths = {
            email: min(10, len(catalog) - len(played))
            for email, played in histories.items()
        }
        expected_ranks = [
            (email, rank + 1)
            for email, length in lengths.items()
            for rank in range(length)
        ]
        assert_rows_equal([row[:2] for row in rows], expected_ranks)
        model_pairs = {(row.email, row.track_id) for row in rows}
        assert len(model_pairs) == len(rows)
        assert all(
            track in catalog and track not in histories[email]
            for email, track in model_pairs
        )

        popularity = Counter(track for played in histories.values() for track in played)
        ranked_tracks = sorted(catalog, key=lambda track: (-popularity[track], track))
        baseline_pairs = {
            (email, track)
            for email, played in histories.items()
            for track in islice(
                (track for track in ranked_tracks if track not in played), 10
            )
        }
        hit_counts = {
            "model": len(model_pairs & targets),
            "most_heard": len(baseline_pairs & targets),
        }
        report_df = (
            output(f"{run_id}/history_evaluation")
            .read()
            .select("method", "n_targets_found")
        )
        assert_rows_equal(report_df, hit_counts.items() if rows else [])
        assert (
            len(histories) < 500
            or hit_counts["model"] >= 1.3 * hit_counts["most_heard"]
        )

    check_each_dir(input_dirs, check)


def test_truncated_chart_search_matches_full_ranking(
    spark, odd_dir, out_dir, output, monkeypatch, nothing_small
):
    monkeypatch.setattr(history, "POSITIONS_PER_ROW", 7)
    rows = sorted(
        play_history.learn_from_play_history(spark, odd_dir, out_dir).collect()
    )
    catalog, histories, _ = histories_and_targets(odd_dir)
    chart_by_email = {
        row.email: row.chart for row in output("favourite_sounds").read().collect()
    }
    global_counts = Counter(track for played in histories.values() for track in played)
    chart_counts = Counter(
        (chart_by_email[email], track)
        for email in histories
        for track in histories[email]
    )
    for email, played in histories.items():
        ranked = sorted(
            (-chart_counts[chart_by_email[email], t], -global_counts[t], t)
            for t in catalog - played
        )
        assert [row.track_id for row in rows if row.email == email] == [
            t for *_, t in ranked[:10]
        ]


def test_single_listener_cluster_falls_back_to_global_chart(spark):
    plays = [("a", 1, 0), ("b", 2, 1), ("b", 3, 1), ("c", 3, 1)]
    plays_df = spark.createDataFrame(
        plays, "email string, track_id bigint, cluster_id int"
    )
    favourites_df = history.get_favourite_clusters(plays_df)
    charts = history.build_charts(
        plays_df, favourites_df, spark.range(5).toDF("track_id")
    )
    expected_tracks = {"a": [3, 2, 0], "b": [1, 0, 4], "c": [2, 1, 0]}
    expected = [
        (email, *entry)
        for email in expected_tracks
        for entry in enumerate(expected_tracks[email], 1)
    ]
    assert_rows_equal(
        history.recommend_from_cluster_charts(favourites_df, charts, plays_df, 3),
        expected,
    )


def test_extended_search_runs_only_for_listeners_who_played_top_tracks(
    spark, monkeypatch
):
    searched_emails = set()
    original_first_unheard = history._first_unheard

    def spy_first_unheard(listeners_df, charts, plays_df, n):
        searched_emails.update(row.email for row in plays_df.collect())
        return original_first_unheard(listeners_df, charts, plays_df, n)

    monkeypatch.setattr(history, "_first_unheard", spy_first_unheard)
    plays = [("avid", track, 0) for track in range(200)] + [
        ("new", 1, 0),
        ("rare", 300, 0),
    ]
    plays_df = spark.createDataFrame(
        plays, "email string, track_id bigint, cluster_id int"
    )
    favourites_df = history.get_favourite_clusters(plays_df)
    charts = history.build_charts(
        plays_df, favourites_df, spark.range(400).toDF("track_id")
    )
    expected_tracks = {"avid": [300, 200, 201], "new": [0, 2, 3], "rare": [1, 0, 2]}
    expected = [
        (email, *entry)
        for email in expected_tracks
        for entry in enumerate(expected_tracks[email], 1)
    ]
    assert_rows_equal(
        history.recommend_from_cluster_charts(favourites_df, charts, plays_df, 3),
        expected,
    )
    assert searched_emails == {"avid"}


def test_plays_after_cutoff_do_not_leak_into_model(spark, odd_dir, tmp_path):
    tables = edge_case_tables()
    tables["library_actions"] = [
        row for row in tables["library_actions"] if row[1] < CUTOFF
    ]
    expected_df = play_history.learn_from_play_history(
        spark, write_tables(tmp_path, tables)
    )
    assert_rows_equal(play_history.learn_from_play_history(spark, odd_dir), expected_df)


def test_invalid_cutoff_date_raises(spark, odd_dir):
    with pytest.raises(Exception, match="next spring"):
        play_history.recommendation_hit_rate(
            spark, odd_dir, cutoff="next spring"
        ).collect()
