"""Track popularity and recommendation jobs based on the play log, `library_actions`.

Only signed-in plays count, whether or not the email is registered. Offline evaluation uses a
temporal split: plays before `cutoff` are the history and tracks first played later are the targets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegrove.defaults import TOP_K
from tonegrove.models import ClusterModel
from tonegrove.operators import clustering, history
from tonegrove.plans import inputs
from tonegrove.plans.training import save_model
from tonegrove.runtime import materialize, create_small_dataframe, run_concurrently
from tonegrove.skew import join_materialized, top_per_group
from tonegrove.sources.workspace import Workspace

# The first day of the held-out period.
CUTOFF = "2024-04-15"

# Cluster counts tried during model selection. With one cluster, the model is global popularity.
CANDIDATE_CLUSTER_COUNTS = (20, 10, 1)

# Length of the validation window at the end of the history, used to compare candidate models.
VALIDATION_DAYS = 10


def approximate_track_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per track, shuffling compact sketches instead of emails."""
    actions = Workspace(spark, data_dir).read("library_actions")
    return history.estimate_track_audiences(history.extract_track_plays(actions))


def popular_in_cluster(
    spark: SparkSession, data_dir: str, *, n: int = TOP_K
) -> DataFrame:
    """Rank each cluster's tracks by distinct listeners, then play count, instead of by id."""
    workspace = Workspace(spark, data_dir)
    audiences = history.count_track_audiences(
        history.extract_track_plays(workspace.read("library_actions"))
    )
    played_tracks = audiences.join(inputs.clustered_catalog(workspace), "track_id")
    sort_keys = [-col("n_emails"), -col("n_plays"), "track_id"]
    top_tracks = top_per_group(played_tracks, ["cluster_id"], sort_keys, n)
    return top_tracks.select("cluster_id", "rank", "track_id", "n_emails", "n_plays")


def _load_play_pairs(workspace: Workspace, cutoff: str) -> DataFrame:
    plays = history.extract_track_plays(workspace.read("library_actions"))
    return materialize(history.split_history(plays, cutoff).drop("first_played_at"))


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, *, cutoff: str = CUTOFF, n: int = TOP_K
) -> DataFrame:
    """Compare the hit rates of lowest-id and most-popular cluster lists on held-out plays."""
    workspace = Workspace(spark, data_dir)
    clustered, pairs = run_concurrently(
        spark,
        lambda: inputs.read_track_clusters(workspace),
        lambda: _load_play_pairs(workspace, cutoff),
    )
    return history.compute_list_hit_rates(pairs, clustered, n)


def learn_from_play_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
    n: int = TOP_K,
    ks: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
) -> DataFrame:
    """Recommend tracks that are popular among listeners with the same favourite audio cluster.

    The cluster count is selected using only the history: each candidate in `ks` is trained on its
    earlier part and validated on its last days, with scores reported in `model_selection`. The best
    model is written as `sound_model`, `favourite_sounds` and `track_charts`, and applied from the
    saved tables. Also writes `history_recommendations`, and `history_evaluation` with the held-out
    hit counts of the model and of a global popularity baseline.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    catalog = inputs.read_training_catalog(workspace)
    models = _fit_candidate_models(catalog, ks)
    assignments = _assign_clusters_per_model(catalog, models)
    plays = history.extract_track_plays(workspace.read("library_actions"))
    pairs = history.split_history(plays, cutoff)
    pairs = materialize(
        join_materialized(pairs, assignments, ["track_id"], source=plays)
    )
    best_index = _select_best_model(
        workspace, pairs.filter("in_history"), assignments, cutoff, ks, n
    )
    save_model(workspace, models[best_index], "sound_model")
    train_pairs = _get_clustered_history(pairs, best_index)
    favourite_clusters = workspace.save(
        "favourite_sounds", history.get_favourite_clusters(train_pairs)
    )
    charts = workspace.save(
        "track_charts",
        history.build_charts(train_pairs, favourite_clusters, assignments),
    )
    recommendations = history.recommend_from_cluster_charts(
        favourite_clusters, charts, train_pairs, n
    )
    saved_recommendations, baseline = run_concurrently(
        spark,
        lambda: workspace.save("history_recommendations", recommendations),
        lambda: materialize(
            history.recommend_most_popular(favourite_clusters, charts, train_pairs, n)
        ),
    )
    hit_counts = history.count_hits(
        {"model": saved_recommendations, "most_heard": baseline}, pairs
    )
    workspace.report("history_evaluation", hit_counts)
    return saved_recommendations


def _fit_candidate_models(catalog: DataFrame, ks: Sequence[int]) -> list[ClusterModel]:
    scaler = clustering.fit_scaler(catalog)
    scaled = clustering.scale_features(catalog, scaler)
    initial_centers = clustering.get_initial_centers(scaled, max(ks))
    centers_per_k = clustering.refine_centers(scaled, [initial_centers[:k] for k in ks])
    return [ClusterModel(scaler, centers, "sound_kinds") for centers in centers_per_k]


def _assign_clusters_per_model(
    catalog: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return one cluster column per model, so a single join with the plays covers all models."""
    assignments = catalog
    cluster_cols = [f"kind_{i}" for i in range(len(models))]
    for cluster_col, model in zip(cluster_cols, models):
        clustered = clustering.apply_model(assignments, model)
        assignments = clustered.select(
            *assignments.columns, col("cluster_id").alias(cluster_col)
        )
    return materialize(assignments.select("track_id", *cluster_cols))


def _get_clustered_history(pairs: DataFrame, model_index: int) -> DataFrame:
    cluster_id = col(f"kind_{model_index}").alias("cluster_id")
    return pairs.filter("in_history").select("email", "track_id", cluster_id)


def _select_best_model(
    workspace: Workspace,
    history_pairs: DataFrame,
    assignments: DataFrame,
    cutoff: str,
    ks: Sequence[int],
    n: int,
) -> int:
    """Return the index of the first model with the most validation hits before `cutoff`."""
    validation_start = datetime.fromisoformat(cutoff) - timedelta(days=VALIDATION_DAYS)
    pairs = history.split_pairs(history_pairs, str(validation_start))

    def count_validation_hits(model_index: int) -> int:
        train_pairs = _get_clustered_history(pairs, model_index)
        favourite_clusters = materialize(history.get_favourite_clusters(train_pairs))
        charts = materialize(
            history.build_charts(train_pairs, favourite_clusters, assignments)
        )
        recommendations = history.recommend_from_cluster_charts(
            favourite_clusters, charts, train_pairs, n
        )
        return recommendations.join(
            pairs.filter("NOT in_history"), ["email", "track_id"]
        ).count()

    hit_counts = run_concurrently(
        workspace.spark, *(partial(count_validation_hits, i) for i in range(len(ks)))
    )
    scores = create_small_dataframe(
        workspace.spark, list(zip(ks, hit_counts)), "k int, n_targets_found bigint"
    )
    workspace.report("model_selection", scores)
    return hit_counts.index(max(hit_counts))
