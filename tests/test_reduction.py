"""Tests for PCA and the feature tables built on it against a reference SVD."""

from itertools import batched

import numpy as np
import pytest

from tests.support import direct
from tests.support.compare import assert_rows_equal, check_each_dir, fetch_sql_rows
from tests.support.failures import stopped_at
from tests.support.odd_tables import edge_case_tables
from tests.support.tables import write_tables
from tonegrove.functions.feature_text import restore_feature_text
from tonegrove.operators import audio, blocks, reduction
from tonegrove.plans import archive, feature_tables, resumable
from tonegrove.plans.end_to_end import audio_to_recommendations
from tonegrove.plans.inputs_sql import LISTENERS_CTE, SONG_TRACK_ID
from tonegrove.sources.feature_csv import batch_table


def score_rows(records, extra_values=(), fitted_on=None):
    """Return the expected PCA score rows for (key, track ID, vector) records."""
    scores = direct.scores([vector for *_, vector in records], fitted_on)
    return [
        (records[i][0], dim, records[i][1], *extra_values, x)
        for (i, dim), x in np.ndenumerate(scores)
    ]


def batch_score_rows(records, batch_size=1000, first_batch_id=0):
    batches = enumerate(batched(records, batch_size), first_batch_id)
    return [row for batch_id, batch in batches for row in score_rows(batch, [batch_id])]


def load_archived_features(data_dir):
    return [tuple(row.values()) for row in direct.load_archive(data_dir)]


def load_extracted_features(data_dir):
    return [
        (path, direct.stem(path), x) for path, x in direct.features(data_dir).items()
    ]


def component_rows(data_dir):
    vectors = [vector for *_, vector in load_archived_features(data_dir)]
    if not vectors:
        return []
    variances = direct.scores(vectors).var(axis=0)
    cumulative_ratios = (
        variances.cumsum() / direct.z_scores(vectors, vectors).var(axis=0).sum()
    )
    loadings = np.ndenumerate(direct.components(vectors))
    return [
        (c, dim, loading, variances[c], cumulative_ratios[c])
        for (c, dim), loading in loadings
    ]


def recommendation_rows(data_dir):
    records = load_extracted_features(data_dir)
    scored = reversed(
        list(zip(records, direct.scores([vector for *_, vector in records])))
    )
    tracks = {
        int(track): (path, x) for (path, track, _), x in scored if track.isdigit()
    }
    ids = sorted(tracks)
    points = direct.min_max_scale(np.array([tracks[track][1] for track in ids]))
    cluster_by_track = dict(
        zip(
            ids,
            direct.assign_clusters(
                points, direct.run_lloyd_kmeans(points, points[:10])
            ),
        )
    )
    libraries_sql = f"WITH {LISTENERS_CTE} SELECT email, list({SONG_TRACK_ID}) FROM entries GROUP BY 1"
    for email, owned in fetch_sql_rows(data_dir, libraries_sql):
        for cluster in {
            cluster_by_track[track] for track in owned if track in cluster_by_track
        }:
            candidates = [track for track in ids if cluster_by_track[track] == cluster][
                :10
            ]
            yield from (
                (email, t, cluster, tracks[t][0]) for t in candidates if t not in owned
            )


EXPECTED = {
    archive.pca_reduce: lambda data_dir: score_rows(load_archived_features(data_dir)),
    archive.reduce_per_batch: lambda data_dir: batch_score_rows(
        load_archived_features(data_dir)
    ),
    feature_tables.build_feature_table: lambda data_dir: batch_score_rows(
        load_extracted_features(data_dir)
    ),
    feature_tables.build_feature_table_global: lambda data_dir: score_rows(
        load_extracted_features(data_dir)
    ),
    audio_to_recommendations: recommendation_rows,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_matches_reference(spark, data_dirs, scalable_plans, job):
    check_each_dir(
        data_dirs,
        lambda data_dir: assert_rows_equal(
            job(spark, data_dir), EXPECTED[job](data_dir), 1e-7
        ),
    )


def test_new_audio_uses_projection_fitted_on_archive_only(spark, data_dirs):
    def check(data_dir):
        training_vectors = [vector for *_, vector in load_archived_features(data_dir)]
        scores_df = feature_tables.project_new_audio(spark, data_dir)
        # With a single archived row, the direction of the only component is arbitrary.
        tolerance = np.inf if len(training_vectors) == 1 else 1e-7
        assert_rows_equal(
            scores_df,
            score_rows(load_extracted_features(data_dir), fitted_on=training_vectors),
            tolerance,
        )

    check_each_dir(data_dirs, check)


def test_components_match_reference(spark, data_dirs):
    sample_dir, edge_case_dir, single_row_dir, empty_dir = data_dirs
    for data_dir in (sample_dir, edge_case_dir, empty_dir):
        assert_rows_equal(
            archive.pca_components(spark, data_dir), component_rows(data_dir)
        )
    single_component_df = archive.pca_components(spark, single_row_dir).drop("loading")
    assert_rows_equal(single_component_df, [(0, dim, 0.0, None) for dim in range(15)])


def test_pca_with_summaries_merged_on_executors_matches_known_values(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_COLLECTED", 2)
    vectors = [[1.0, 5.0, 2.0], [2.0, 5.0, 4.0], [3.0, 5.0, 9.0]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, features array<double>"
    )
    projection = reduction.fit_projection(df.repartition(9, "id"))
    assert projection.variances * 1.5 == pytest.approx(
        [2.956088, 0.043912, 0], abs=1e-6
    )
    first_component_df = reduction.project(df, projection).selectExpr(
        "id", "audio_features[0]"
    )
    assert_rows_equal(
        first_component_df, enumerate([-1.586602, -0.240192, 1.826794]), 1e-6
    )


def test_fit_rejects_mixed_vector_lengths(spark):
    df = spark.createDataFrame([([1.0],), ([1.0, 2.0, 3.0],)], "features array<double>")
    with pytest.raises(Exception, match="one length"):
        reduction.fit_projection(df.coalesce(1))


def assert_csv_matches_store(spark, out_dir, store):
    csv_df = batch_table(spark, f"{out_dir}/feature_csv").read()
    parsed_df = csv_df.withColumn(
        "audio_features", restore_feature_text("audio_features")
    )
    assert_rows_equal(
        parsed_df,
        store.read().selectExpr("nullif(track_id, '')", "audio_features"),
        0.0,
    )


@pytest.mark.parametrize("table", ["feature_docs", "feature_csv"])
def test_batch_build_resumes_without_loss_or_duplicates(
    spark, sample_dir, out_dir, output, table
):
    with stopped_at(table):
        feature_tables.build_feature_table(spark, sample_dir, out_dir, batch_size=73)
    scores_df = feature_tables.build_feature_table(
        spark, sample_dir, out_dir, batch_size=73
    )
    assert_rows_equal(
        scores_df, batch_score_rows(load_extracted_features(sample_dir), 73), 1e-7
    )
    assert_csv_matches_store(spark, out_dir, output("feature_docs"))
    failed_paths = [
        (path,) for path, clip in direct.clips(sample_dir).items() if not clip
    ]
    assert_rows_equal(output("audio_failures").read().select("path"), failed_paths)


def test_restart_skips_committed_files_and_does_not_shuffle_audio(
    spark, sample_dir, out_dir, monkeypatch, nothing_small
):
    original_feature_vectors = audio.feature_vectors
    paths_per_step = []

    def spy_feature_vectors(files_df, analysis):
        plan = files_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan
        paths_per_step.append(
            files_df.filter("content IS NOT NULL").select("path").collect()
        )
        return original_feature_vectors(files_df, analysis)

    monkeypatch.setattr(audio, "feature_vectors", spy_feature_vectors)
    monkeypatch.setattr(resumable, "FILES_PER_STEP", 100)
    monkeypatch.setattr(resumable, "spread", lambda df, key: df)
    with stopped_at("extractions", write=2, after=True):
        feature_tables.build_feature_table(spark, sample_dir, out_dir, batch_size=73)
    scores_df = feature_tables.build_feature_table(
        spark, sample_dir, out_dir, batch_size=73
    )
    decoded_paths = sum(paths_per_step, [])
    assert len(paths_per_step) == 3 and len(decoded_paths) == len(set(decoded_paths))
    assert_rows_equal(
        scores_df, batch_score_rows(load_extracted_features(sample_dir), 73), 1e-7
    )


def test_new_files_are_assigned_to_new_batches(spark, odd_dir, tmp_path, out_dir):
    initial_files = [
        file
        for file in edge_case_tables()["audio_files"]
        if file[0].startswith("corpus/")
    ]
    initial_dir = write_tables(tmp_path, {"audio_files": initial_files})
    feature_tables.build_feature_table(spark, initial_dir, out_dir)
    scores_df = feature_tables.build_feature_table(spark, odd_dir, out_dir)
    expected = [
        (path, int(not path.startswith("corpus/"))) for path in direct.frames(odd_dir)
    ]
    assert_rows_equal(scores_df.filter("dim = 0").select("path", "batch_id"), expected)


def test_in_place_build_preserves_imported_documents(spark, odd_dir, out_dir, output):
    tables = edge_case_tables()
    feature_tables.build_feature_table(spark, write_tables(out_dir, tables), out_dir)
    expected_count = len(tables["feature_docs"]) + len(direct.frames(odd_dir))
    assert output("feature_docs").read().count() == expected_count


def test_global_rerun_overwrites_output_and_saves_projection(
    spark, odd_dir, out_dir, output
):
    for _ in range(2):
        scores_df = feature_tables.build_feature_table_global(spark, odd_dir, out_dir)
    assert output("feature_docs").read().count() == len(direct.frames(odd_dir))
    assert_csv_matches_store(spark, out_dir, output("feature_docs"))
    write_tables(out_dir, {"audio_files": edge_case_tables()["audio_files"]})
    assert_rows_equal(
        feature_tables.project_new_audio(spark, out_dir, use_saved=True), scores_df, 0.0
    )


def test_completed_stages_are_reused_until_corpus_changes(
    spark, tmp_path, out_dir, output
):
    def count_versions():
        return len(output("feature_docs").tags()), len(output("saved_model").tags())

    data_dir = write_tables(tmp_path, edge_case_tables())
    for table in ("saved_model", "listener_recommendations"):
        with stopped_at(table):
            audio_to_recommendations(spark, data_dir, out_dir)
    assert_rows_equal(
        audio_to_recommendations(spark, data_dir, out_dir),
        recommendation_rows(data_dir),
    )
    assert count_versions() == (1, 1)
    assert output("clustering_scores").read().first().silhouette > 0

    write_tables(tmp_path, {"audio_files": edge_case_tables()["audio_files"][:30]})
    audio_to_recommendations(spark, data_dir, out_dir)
    assert count_versions() == (2, 2)
