"""Tests for nearest-neighbour search and taste vectors against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import direct
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    check_each_dir,
    fetch_sql_rows,
)
from tonegrove.kernels.cells import find_cells_within_radius, build_cell_tree
from tonegrove.operators import cell_index, neighbours
from tonegrove.plans import listener_recommendations, track_recommendations
from tonegrove.plans.inputs_sql import LISTENERS_CTE, SONG_TRACK_ID
from tonegrove.plans.track_recommendations_sql import (
    NEAREST_IN_CLUSTER,
    RECALL_BY_PROBES,
)


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the size limits so a small catalog splits into multi-level cells, shards and lanes."""
    sizes = {
        "CELL_TRACKS": 24,
        "DRAWS_PER_CELL": 4,
        "CELLS_PER_TREE": 8,
        "LANE_ROWS": 100,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(cell_index, name, size)
    monkeypatch.setattr(neighbours, "TILE_TRACKS", 20)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 16)


def track_queries(data_dir):
    """Map each track to its vector and the indices of the tracks to exclude from its results."""
    ids, points, _ = direct.load_scaled_catalog_and_centers(data_dir)
    return {track: (points[i], [i]) for i, track in enumerate(ids)}


def taste_queries(data_dir):
    """Map each listener who owns catalog tracks to their taste vector and owned track indices."""
    ids, points, _ = direct.load_scaled_catalog_and_centers(data_dir)
    libraries_sql = f"WITH {LISTENERS_CTE} SELECT email, list({SONG_TRACK_ID}) FROM entries GROUP BY 1"
    index_by_track = {track: i for i, track in enumerate(ids)}
    owned_indices = {
        email: [
            index_by_track[track] for track in set(tracks) if track in index_by_track
        ]
        for email, tracks in fetch_sql_rows(data_dir, libraries_sql)
    }
    return {
        email: (points[indices].mean(axis=0), indices)
        for email, indices in owned_indices.items()
        if indices
    }


def validate_and_compute_recall(result_df, queries, data_dir):
    """Validate the length, order and distances of each neighbour list, then return the recall."""
    ids, points, _ = direct.load_scaled_catalog_and_centers(data_dir)
    results_by_query, hits = defaultdict(list), []
    for query, *entry in sorted(result_df.collect()):
        results_by_query[query].append(entry)
    assert results_by_query.keys() <= queries.keys()
    for query, (vector, excluded_indices) in queries.items():
        exact_distances = ((points - vector) ** 2).sum(axis=1)
        exact_distances[excluded_indices] = np.inf
        k, entries = min(10, len(ids) - len(excluded_indices)), results_by_query[query]
        assert [rank for rank, *_ in entries] == list(range(1, k + 1))
        sort_keys = [(distance, track) for _, track, distance in entries]
        assert sort_keys == sorted(set(sort_keys))
        threshold = np.partition(exact_distances, k - 1)[k - 1] + 1e-9
        for distance, track in sort_keys:
            assert abs(exact_distances[ids.searchsorted(track)] - distance) < 1e-9
            hits.append(distance <= threshold)
    return np.mean(hits or [True])


SEARCHES = {
    track_recommendations.approximate_nearest_tracks: track_queries,
    listener_recommendations.recommend_by_taste: taste_queries,
}


@pytest.mark.parametrize("job", SEARCHES, ids=lambda job: job.__name__)
def test_approximate_search_meets_recall_threshold(spark, data_dirs, large_dir, job):
    def check(data_dir):
        assert (
            validate_and_compute_recall(
                job(spark, data_dir), SEARCHES[job](data_dir), data_dir
            )
            >= 0.93
        )

    check_each_dir([*data_dirs, large_dir], check)


@pytest.mark.parametrize("job", SEARCHES, ids=lambda job: job.__name__)
def test_full_reach_is_exact_across_many_tiles(
    spark, odd_dir, tiny_cells, nothing_small, job
):
    assert (
        validate_and_compute_recall(
            job(spark, odd_dir, reach=1.0), SEARCHES[job](odd_dir), odd_dir
        )
        == 1
    )


def test_exact_jobs_match_sql_across_many_tiles(spark, sample_dir, odd_dir, tiny_cells):
    def check(data_dir):
        nearest_df = track_recommendations.nearest_in_cluster(spark, data_dir)
        assert_matches_sql(nearest_df, data_dir, NEAREST_IN_CLUSTER)
        recall_df = track_recommendations.cluster_search_recall(spark, data_dir)
        assert_matches_sql(recall_df, data_dir, RECALL_BY_PROBES)

    check_each_dir([sample_dir, odd_dir], check)


def test_distance_ties_are_broken_by_lowest_track_id(spark, tiny_cells):
    points = np.random.default_rng(0).integers(0, 5, (400, 3)).astype(float)
    tracks_df = spark.createDataFrame(
        enumerate(points.tolist()), ["track_id", "scaled"]
    )
    distances = direct.pairwise_squared_distances(points, points) + np.diag(
        [np.inf] * len(points)
    )
    expected = [
        (query, rank, track, row[track])
        for query, row in enumerate(distances)
        for rank, track in enumerate(row.argsort(kind="stable")[:4], 1)
    ]
    assert_rows_equal(neighbours.find_similar_tracks(tracks_df, tracks_df, 4), expected)


def test_cell_size_is_bounded_with_small_initial_sample(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "CELL_TRACKS", 128)
    monkeypatch.setattr(cell_index, "CELLS_PER_TREE", 8)
    vector_expr = "array(rand(1), rand(2), randn(3)) AS scaled"
    points_df = spark.range(40_000).selectExpr(
        "id AS track_id", vector_expr, "0 AS zone"
    )
    index = cell_index.CellIndex.grow(points_df, 1)
    cell_sizes = [
        row[1] for row in index.locate(points_df).groupBy("cell").count().collect()
    ]
    assert (
        len(index.levels) == 2
        and sum(cell_sizes) == 40_000
        and max(cell_sizes) < 3 * 128
    )


def test_excluding_popular_track_does_not_skew_tiles(spark, monkeypatch):
    max_tile_sizes = []
    original_per_tile = neighbours._per_tile

    def spy_per_tile(tiles_df, *args):
        max_tile_sizes.append(
            max(
                row[3]
                for row in tiles_df.groupBy("cell", "shard", "lane").count().collect()
            )
        )
        return original_per_tile(tiles_df, *args)

    monkeypatch.setattr(neighbours, "_per_tile", spy_per_tile)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 1000)
    monkeypatch.setattr(cell_index, "CELL_TRACKS", 64)
    tracks_df = spark.range(3000).selectExpr(
        "id AS track_id", "array(rand(1), rand(20)) AS scaled"
    )
    queries_df = spark.range(20_000).selectExpr(
        "id AS query_id", "array(rand(40), rand(60)) AS scaled"
    )
    excluded_df = queries_df.selectExpr("query_id", "7L AS track_id")
    results = neighbours.find_nearest_tracks(
        queries_df, tracks_df, 1, excluded_df
    ).collect()
    assert len(results) == 20_000 and all(row.track_id != 7 for row in results)
    assert max(max_tile_sizes) < 1500


def test_queries_are_shuffled_per_region_and_match_per_cell_results(spark, monkeypatch):
    shuffle_row_counts = []
    original_per_tile = neighbours._per_tile

    def spy_per_tile(tiles_df, *args):
        shuffle_row_counts.append(tiles_df.count())
        return original_per_tile(tiles_df, *args)

    monkeypatch.setattr(neighbours, "_per_tile", spy_per_tile)
    monkeypatch.setattr(cell_index, "CELL_TRACKS", 16)
    monkeypatch.setattr(cell_index, "DRAWS_PER_CELL", 16)
    points = np.random.default_rng(0).integers(0, 4, (2048, 10)).astype(float)
    tracks_df = spark.createDataFrame(
        enumerate(points.tolist()), ["track_id", "scaled"]
    )
    queries_df = tracks_df.toDF("query_id", "scaled")
    excluded_df = spark.range(len(points)).selectExpr(
        "id AS query_id", "id AS track_id"
    )
    distances = direct.pairwise_squared_distances(points, points) + np.diag(
        [np.inf] * len(points)
    )
    expected = [
        (query, rank, track, row[track])
        for query, row in enumerate(distances)
        for rank, track in enumerate(row.argsort(kind="stable")[:10], 1)
    ]
    assert_rows_equal(
        neighbours.find_nearest_tracks(queries_df, tracks_df, 10, excluded_df), expected
    )
    # Ties cause uneven splits, so allow up to twice the target of 16 regions.
    assert max(shuffle_row_counts) <= 32 * len(points)

    per_region_rows = neighbours.find_similar_tracks(
        tracks_df, tracks_df, 10, 0.3
    ).collect()
    monkeypatch.setattr(cell_index, "REGION_CELLS", 1)
    assert_rows_equal(
        neighbours.find_similar_tracks(tracks_df, tracks_df, 10, 0.3), per_region_rows
    )


@settings(max_examples=60, deadline=None, database=None)
@given(arrays(float, (40, 3), elements=st.floats(-4, 4, width=16)), st.floats(0, 9))
def test_radius_search_returns_cell_of_every_point_in_range(points, sq_radius):
    tree = build_cell_tree([points[::2]], 2)
    zones = np.zeros(len(points), int)
    _, assigned_cells = find_cells_within_radius(
        tree, points, zones, np.full(len(points), -np.inf)
    )
    query_cell_pairs = set(
        zip(
            *find_cells_within_radius(
                tree, points, zones, np.full(len(points), sq_radius)
            )
        )
    )
    pairs_in_range = np.argwhere(
        direct.pairwise_squared_distances(points, points) <= sq_radius
    )
    assert {
        (query, assigned_cells[point]) for query, point in pairs_in_range
    } <= query_cell_pairs


def test_segments_fit_taste_vectors_at_least_as_well_as_saved_clusters(
    spark, data_dirs
):
    def check(data_dir):
        queries = taste_queries(data_dir)
        rows = listener_recommendations.listener_segments(spark, data_dir).collect()
        track_counts = [(email, len(owned)) for email, (_, owned) in queries.items()]
        assert_rows_equal([row[:2] for row in rows], track_counts)
        if rows:
            points = np.array([queries[row.email][0] for row in rows])
            error, stable_fraction = direct.evaluate_clustering(
                points, np.array([r.segment_id for r in rows])
            )
            baseline_labels = direct.assign_clusters(
                points, direct.load_scaled_catalog_and_centers(data_dir)[2]
            )
            assert stable_fraction >= 0.9
            assert (
                error <= direct.evaluate_clustering(points, baseline_labels)[0] + 1e-9
            )

    check_each_dir(data_dirs, check)
