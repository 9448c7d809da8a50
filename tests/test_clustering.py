"""Test cluster fitting and evaluation against reference Lloyd's k-means and silhouette scores."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from tests.support import direct
from tests.support.compare import assert_rows_equal, check_each_dir, fetch_sql_rows
from tests.support.odd_tables import edge_case_tables
from tests.support.tables import read_rows, write_tables
from tonegrove.functions.vectors import to_ml_vector
from tonegrove.kernels.centers import nearest_center
from tonegrove.operators import clustering, evaluation
from tonegrove.plans import inputs, model_reports, track_recommendations, training
from tonegrove.plans.training_sql import CLUSTER_MEMBERS
from tonegrove.runtime import materialize
from tonegrove.sources.model_tables import load_cluster_model
from tonegrove.sources.workspace import Workspace


def make_vector_df(spark, vectors):
    return spark.createDataFrame(
        enumerate(vectors), "track_id long, audio_features array<double>"
    )


def single_precision_points(data_dir):
    return direct.min_max_scale(
        direct.load_catalog(data_dir)[1].astype(np.float32).astype(float)
    )


def test_scaling_centers_constant_dimension_and_does_not_clip(spark):
    train_df = make_vector_df(
        spark, [[1.0, 5.0, 2.0], [2.0, 5.0, 4.0], [3.0, 5.0, 9.0]]
    )
    test_df = make_vector_df(spark, [[2.0, 5.0, 4.0], [9.0, 7.0, np.nan]])
    scaled_df = clustering.scale_features(
        test_df, clustering.fit_scaler(train_df)
    ).drop("audio_features")
    assert_rows_equal(scaled_df, [(0, [0.5, 0.5, 2 / 7]), (1, [4.0, 0.5, np.nan])])


def test_nearest_center_resolves_ties_and_near_ties_at_large_magnitudes():
    centers = 1e8 + np.array([[2.0], [0.0], [0.0]])
    points = 1e8 + np.array([[1.0], [1 - 1e-6], [1 + 1e-6], [0.0]])
    assert list(nearest_center(points, centers)) == [0, 1, 0, 1]


def test_clustering_scores_match_hand_computed_values(spark):
    points_df = make_vector_df(spark, [[0.0], [1.0], [10.0], [11.0]]).toDF(
        "track_id", "scaled"
    )
    scores_df = evaluation.clustering_scores(
        clustering.assign_nearest_center(points_df, np.array([[0.5], [10.5]]))
    )
    assert_rows_equal(scores_df, [(4, 2, 0.989950, 1.0)], 1e-6)


def test_reproducible_fit_is_independent_of_partitioning(spark, sample_dir):
    catalog_df = inputs.read_catalog(Workspace(spark, sample_dir))
    single_partition_model, multi_partition_model = (
        clustering.fit_reproducible(materialize(catalog_df.repartition(n)))
        for n in (1, 7)
    )
    assert (
        single_partition_model.centers.tobytes()
        == multi_partition_model.centers.tobytes()
    )


def test_item_vector_recommendations_match_expected_after_five_iterations(
    spark, sample_dir
):
    recommendations_df = track_recommendations.recommend_item_vectors(
        spark, sample_dir, max_updates=5
    )
    track_ids = [
        row.track_id
        for row in recommendations_df.filter("seed_id = 3").orderBy("rank").collect()
    ]
    assert track_ids == [3, 30, 41, 44, 51, 61, 63, 73, 111, 125]


def test_saved_model_is_reloaded_by_downstream_jobs(spark, out_dir, output):
    write_tables(out_dir, edge_case_tables())
    assignments_df = training.kmeans_reproducible(spark, out_dir, out_dir)
    assert_rows_equal(
        training.assign_clusters(spark, out_dir, out_dir).drop("doc_id"),
        assignments_df,
        0.0,
    )
    training.kmeans_warm_start(spark, out_dir, out_dir)
    model_table = output("saved_model")
    old_model, new_model = (
        load_cluster_model(model_table.read_part(tag)) for tag in model_table.tags()
    )
    assert (old_model.scaler.lo == new_model.scaler.lo).all()
    training.minmax_scale(spark, out_dir, out_dir)
    assert (
        load_cluster_model(output("scaler").read()).scaler.hi == old_model.scaler.hi
    ).all()


def test_cluster_members_are_read_from_saved_catalog(spark, odd_dir, out_dir):
    training.assign_clusters(spark, odd_dir, out_dir)
    expected = fetch_sql_rows(odd_dir, f"FROM ({CLUSTER_MEMBERS}) WHERE cluster_id = 2")
    assert expected
    assert_rows_equal(training.cluster_members(spark, out_dir, cluster_id=2), expected)


def test_warm_start_matches_reference_kmeans(spark, data_dirs):
    def check(data_dir):
        _, points, initial_centers = direct.load_scaled_catalog_and_centers(data_dir)
        centers = direct.run_lloyd_kmeans(points, initial_centers)
        sizes = np.bincount(direct.assign_clusters(points, centers), minlength=10)
        expected = [
            (*idx, x, x - initial_centers[idx], sizes[idx[0]])
            for idx, x in np.ndenumerate(centers)
        ]
        assert_rows_equal(training.kmeans_warm_start(spark, data_dir), expected)

    check_each_dir(data_dirs, check)


def test_tuning_matches_separate_fits(spark, data_dirs):
    def check(data_dir):
        points = direct.min_max_scale(direct.load_catalog(data_dir)[1])
        rows = []
        for k in (2, 5, 10, 20, 40):
            centers = direct.run_lloyd_kmeans(points, points[:k])
            labels = direct.assign_clusters(points, centers)
            wssse = ((points - centers[labels]) ** 2).sum()
            rows.append((k, len(set(labels)), wssse, direct.silhouette(points, labels)))
        best = max(rows, key=lambda row: row[3] or -2)
        expected = [(*row, row is best and row[3] is not None) for row in rows]
        assert_rows_equal(model_reports.tune_k(spark, data_dir), expected)

    check_each_dir(data_dirs, check)


def test_seeded_training_scores_match_returned_clusters(spark, data_dirs):
    def check(data_dir):
        rows = sorted(training.train_catalog(spark, data_dir).collect())
        assert [row.track_id for row in rows] == list(direct.load_catalog(data_dir)[0])
        if rows:
            points = single_precision_points(data_dir)
            labels = np.array([row.cluster_id for row in rows])
            wssse, converged_fraction = direct.evaluate_clustering(points, labels)
            assert converged_fraction >= 0.95
            assert wssse - 1e-9 <= rows[0].wssse <= 1.02 * wssse + 1e-9
            scores = sum(row.sq_distance for row in rows), direct.silhouette(
                points, labels
            )
            assert_rows_equal({(row.wssse, row.silhouette) for row in rows}, [scores])

    check_each_dir(data_dirs, check)


def test_seeded_training_writes_model_catalog_scores_and_rejects(
    spark, large_dir, out_dir, output
):
    first_row = training.train_catalog(spark, large_dir, out_dir).first()
    points = single_precision_points(large_dir)
    reference_wssse = (
        direct.pairwise_squared_distances(
            direct.run_lloyd_kmeans(points, points[:10]), points
        )
        .min(axis=0)
        .sum()
    )
    assert first_row.wssse <= 1.3 * reference_wssse

    model = load_cluster_model(output("saved_model").read())
    assert direct.pairwise_squared_distances(model.centers, points).min(
        axis=0
    ).sum() == pytest.approx(first_row.wssse)
    catalog_df = (
        output("clustered_catalog")
        .read()
        .withColumn("features", to_ml_vector("scaled"))
    )
    mllib_silhouette = ClusteringEvaluator(predictionCol="cluster_id").evaluate(
        catalog_df
    )
    assert output("clustering_scores").read().first().silhouette == pytest.approx(
        mllib_silhouette
    )
    n_rejected = output("rejected_documents").read().count()
    assert len(points) + n_rejected == len(read_rows(large_dir, "feature_docs"))


def test_recommends_lowest_track_ids_in_each_seed_cluster(spark, data_dirs, tmp_path):
    def check(data_dir):
        out_dir = str(tmp_path / str(data_dirs.index(data_dir)))
        rows = track_recommendations.train_and_recommend_tracks(
            spark, data_dir, out_dir
        ).collect()
        cluster_by_track = {row.seed_id: row.cluster_id for row in rows}
        ids = direct.load_catalog(data_dir)[0]
        labels = np.array([cluster_by_track[track_id] for track_id in ids])
        expected = [
            (seed_id, rank, label, track_id)
            for seed_id, label in zip(ids, labels)
            for rank, track_id in enumerate(ids[labels == label][:10], 1)
        ]
        assert_rows_equal(rows, expected)
        if rows:
            assert (
                direct.evaluate_clustering(single_precision_points(data_dir), labels)[1]
                >= 0.95
            )
        recommendations_df = track_recommendations.recommend_for_track(spark, out_dir)
        assert_rows_equal(recommendations_df, [row for row in expected if row[0] == 3])
        assert track_recommendations.recommend_for_track(
            spark, out_dir, track_id=-1
        ).isEmpty()

    check_each_dir(data_dirs, check)


def test_feature_ranges_are_exact_and_percentiles_within_tolerance(
    spark, data_dirs, large_dir
):
    def check(data_dir):
        [model], vectors = (
            read_rows(data_dir, "saved_model"),
            direct.load_catalog(data_dir)[1],
        )
        rows = model_reports.profile_feature_ranges(spark, data_dir).collect()
        assert len(rows) == (10 if len(vectors) else 0)
        for dim, *exact_stats, p01, p50, p99 in rows:
            x = np.sort(vectors[:, dim])
            out_of_range_counts = (x < model["lo"][dim]).sum(), (
                x > model["hi"][dim]
            ).sum()
            assert exact_stats == [len(x), x[0], x[-1], *out_of_range_counts]
            for q, value in ((0.01, p01), (0.5, p50), (0.99, p99)):
                assert (
                    abs(np.flatnonzero(x == value) + 1 - q * len(x)).min()
                    <= len(x) / 1000 + 1
                )

    check_each_dir([*data_dirs, large_dir], check)


def test_best_model_family_has_neighbour_recall_above_chance(spark, data_dirs):
    def check(data_dir):
        rows = model_reports.compare_model_families(spark, data_dir).collect()
        assert len(rows) == (3 if len(direct.load_catalog(data_dir)[0]) > 1 else 0)
        if rows:
            [best] = [row for row in rows if row.is_best]
            assert best.score == max(row.score for row in rows)
            assert best.neighbour_recall > 2 * best.chance_recall

    check_each_dir(data_dirs, check)
