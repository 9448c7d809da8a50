"""Batch recommendation jobs based on listeners' libraries.

`style` selects how track ids are parsed from songs: 'token' for titles like 'Song 2', 'file' for
file names like '000002.mp3', or 'any' for both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnull, lit, nvl, when

from tonegrove.defaults import TOP_K, N_CLUSTERS
from tonegrove.functions.accounts import is_signed_in
from tonegrove.functions.identifiers import SongStyle, track_filename
from tonegrove.operators import clustering, recommend, taste
from tonegrove.operators.accounts import deduplicate_listeners
from tonegrove.operators.catalog import build_catalog
from tonegrove.operators.libraries import (
    drop_actions_before_signup,
    describe_songs,
    explode_libraries,
    filter_valid_actions,
)
from tonegrove.operators.neighbours import (
    APPROXIMATE_RADIUS_FACTOR,
    find_nearest_tracks,
)
from tonegrove.plans import inputs
from tonegrove.plans.listener_store import apply_signups
from tonegrove.plans.training import report_scores, save_model, save_model_and_catalog
from tonegrove.runtime import (
    generate_unique_name,
    materialize,
    create_small_dataframe,
    run_concurrently,
)
from tonegrove.skew import join_lookup
from tonegrove.sources.documents import Collection
from tonegrove.sources.schemas import FEATURE_DOCS, LISTENERS
from tonegrove.sources.workspace import Workspace

# Sentinel seq for imported listeners and their songs, so they sort before every logged event.
_MIN_SEQ = -(2**63)


def library_seeds(
    spark: SparkSession, data_dir: str, *, style: SongStyle = "token"
) -> DataFrame:
    """Parse each library into seed tracks, including tracks missing from the catalog."""
    seeds = recommend.parse_song_track_ids(
        inputs.read_library_entries(Workspace(spark, data_dir)), style
    )
    aggregations = count("*").alias("n_entries"), F.min("pos").alias("first_pos")
    return seeds.groupBy("email", "track_id").agg(*aggregations)


def resolve_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each song string in the libraries to a catalog track, keeping unmatched songs."""
    workspace = Workspace(spark, data_dir)
    return describe_songs(
        inputs.read_library_entries(workspace), inputs.read_catalog(workspace)
    )


def listener_candidates(
    spark: SparkSession, data_dir: str, *, style: SongStyle = "token", n: int = TOP_K
) -> DataFrame:
    """Generate candidate tracks from each listener's seeds, without filtering out owned tracks."""
    workspace = Workspace(spark, data_dir)
    clustered = inputs.read_track_clusters(workspace)
    owned = recommend.get_owned_tracks(inputs.read_library_entries(workspace), style)
    cluster_lists = recommend.cluster_lists(clustered, n)
    return recommend.candidates(
        recommend.build_candidate_lists(owned, clustered, cluster_lists)
    )


def recommend_for_listeners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    style: SongStyle = "token",
    n: int = TOP_K,
    emails: Sequence[str] | None = None,
) -> DataFrame:
    """Recommend the top `n` tracks of each cluster in a listener's library, excluding owned ones.

    Uses the saved model and the current libraries, and writes `listener_recommendations`. If
    `emails` is provided, only those listeners are processed and the table is not written.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entries = inputs.read_library_entries(workspace)
    clustered = inputs.read_track_clusters(workspace)
    if emails is not None:
        entries = entries.filter(col("email").isin(list(emails)))
        return recommend.recommend_from_libraries(entries, clustered, style, n)
    recommendations = recommend.recommend_from_libraries(entries, clustered, style, n)
    return workspace.save("listener_recommendations", recommendations)


def answer_listener_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    emails: Sequence[str] | None = None,
    style: SongStyle = "token",
    n: int = TOP_K,
) -> DataFrame:
    """Compute point-in-time recommendations for each request, using the library as of its seq.

    Saving the genres form opens the recommendations page, so each `genre_changes` row is a request.
    If `emails` is provided, those are evaluated instead, after all logged events and with a null
    seq. `status` is 'signed_out', 'unknown' if the listener did not exist yet, or 'ok' with
    `track_ids` in ascending order. Each request filters a short per-listener list of validity
    intervals, which avoids rebuilding the library.
    """
    workspace = Workspace(spark, data_dir)
    (documents, _), clustered = run_concurrently(
        spark,
        lambda: apply_signups(workspace),
        lambda: inputs.read_track_clusters(workspace),
    )
    actions = filter_valid_actions(workspace.read("library_actions"), "play", "add")
    songs = inputs.read_library_entries(workspace).select("email", "song", "seq")
    songs = songs.union(
        drop_actions_before_signup(actions, documents).select(*songs.columns)
    )
    additions = recommend.parse_song_track_ids(songs, style).withColumn(
        "since", nvl("seq", lit(_MIN_SEQ))
    )
    spans = recommend.compute_recommendation_spans(
        additions, clustered, recommend.cluster_lists(clustered, n)
    )
    joined_at = F.min(nvl("signup_seq", lit(_MIN_SEQ))).alias("joined_at")
    listeners = documents.groupBy("email").agg(joined_at).join(spans, "email", "left")

    if emails is None:
        requests = workspace.read("genre_changes").select("seq", "email")
    else:
        requests = create_small_dataframe(
            spark, [(None, email) for email in emails], "seq bigint, email string"
        )
    enriched_requests = join_lookup(requests.distinct(), listeners, ["email"], "left")

    def is_before_request(seq: Column) -> Column:
        return seq.isNotNull() & (
            isnull("seq") | (seq < col("seq")) | (seq == _MIN_SEQ)
        )

    is_known = is_before_request(col("joined_at"))
    status = when(is_signed_in("email"), when(is_known, "ok").otherwise("unknown"))
    spans = F.filter(
        "spans",
        lambda span: is_before_request(span["since"])
        & ~is_before_request(span["until"]),
    )
    track_ids = when(status == "ok", coalesce(spans["track_id"], array())).alias(
        "track_ids"
    )
    return enriched_requests.select(
        "seq", "email", status.otherwise("signed_out").alias("status"), track_ids
    )


def train_and_recommend_listeners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    style: SongStyle = "token",
    k: int = N_CLUSTERS,
    n: int = TOP_K,
) -> DataFrame:
    """Retrain reproducibly on the feature store, then generate recommendations for all listeners.

    Writes `saved_model`, `clustered_catalog`, `clustering_scores` and `listener_recommendations`.
    Each recommendation includes the track's audio file name.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    catalog = materialize(inputs.read_catalog(workspace))
    clustered = save_model_and_catalog(
        workspace, clustering.fit_reproducible(catalog, k), catalog
    )
    entries = inputs.read_library_entries(workspace)
    recommendations = recommend.recommend_from_libraries(entries, clustered, style, n)
    with_file_names = recommendations.withColumn(
        "file_name", track_filename("track_id")
    )
    saved_recommendations, _ = run_concurrently(
        spark,
        lambda: workspace.save("listener_recommendations", with_file_names),
        lambda: report_scores(workspace, clustered),
    )
    return saved_recommendations


def recommend_in_document_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_format: str = "json",
    options: Mapping[str, str] | None = None,
    feature_collection: str = "features",
    listener_collection: str = "listeners",
    style: SongStyle = "token",
    k: int = N_CLUSTERS,
    n: int = TOP_K,
) -> DataFrame:
    """Train on a document store's features and update its listeners' `recommendations` by key.

    The store is either a connector configured by `store_format` and `options`, or files under
    `collections`. Missing documents are first inserted from `feature_docs` and `listeners`, if
    those tables exist in the data directory. Only the oldest document per email is updated, and
    only if its recommendations changed. Also writes `saved_model` and `clustered_catalog`.
    Returns the listeners read back from the store.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def prepare_collection(
        table_name: str, collection_name: str, schema: str
    ) -> Collection:
        folder = f"{workspace.out_dir}/collections"
        collection = Collection.named(
            collection_name, schema, folder, store_format, options or {}
        )
        if workspace.version(table_name):
            collection.insert_missing(workspace.read(table_name))
        return collection

    def train() -> DataFrame:
        features = prepare_collection("feature_docs", feature_collection, FEATURE_DOCS)
        catalog = materialize(build_catalog(features.read(spark)))
        return save_model_and_catalog(
            workspace,
            clustering.fit_reproducible(catalog, k),
            catalog,
            generate_unique_name(),
        )

    clustered, store = run_concurrently(
        spark,
        train,
        lambda: prepare_collection("listeners", listener_collection, LISTENERS),
    )
    listeners = materialize(deduplicate_listeners(store.read(spark)))
    recommendations = recommend.recommend_from_libraries(
        explode_libraries(listeners), clustered, style, n
    )
    existing = listeners.selectExpr("doc_id", "email", "recommendations AS stored")
    changes = recommend.with_recommended_files(existing, recommendations)
    changes = materialize(changes.filter("recommendations IS DISTINCT FROM stored"))
    if not changes.isEmpty():
        store.update(changes.select("doc_id", "recommendations"))
    return store.read(spark)


def recommend_by_taste(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = TOP_K,
    reach: float = APPROXIMATE_RADIUS_FACTOR,
) -> DataFrame:
    """Recommend the `n` unowned tracks nearest to the mean feature vector of each library.

    `reach` is the search radius factor, trading compute cost for recall; 1 gives an exact search.
    """
    workspace = Workspace(spark, data_dir)
    tracks, owned = run_concurrently(
        spark,
        lambda: materialize(inputs.read_scaled_catalog(workspace)),
        lambda: materialize(
            recommend.get_owned_tracks(inputs.read_library_entries(workspace))
        ),
    )
    queries = taste.compute_taste_vectors(owned, tracks).withColumnRenamed(
        "email", "query_id"
    )
    excluded = owned.withColumnRenamed("email", "query_id")
    return find_nearest_tracks(queries, tracks, n, excluded, reach).withColumnRenamed(
        "query_id", "email"
    )


def listener_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Segment listeners by the mean feature vector of their libraries. Writes `segment_model`.

    k-means is initialized from the saved track cluster centers, so there is one segment per
    cluster and the segments fit the listeners at least as well as those centers do.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = inputs.saved_model(workspace)
    owned = recommend.get_owned_tracks(inputs.read_library_entries(workspace))
    taste_vectors = materialize(
        taste.compute_taste_vectors(owned, inputs.read_scaled_catalog(workspace, model))
    )
    [centers] = clustering.refine_centers(taste_vectors, [model.centers])
    save_model(
        workspace, replace(model, centers=centers, name="segments"), "segment_model"
    )
    segments = clustering.assign_nearest_center(taste_vectors, centers)
    return segments.selectExpr("email", "n_tracks", "cluster_id AS segment_id")


def recommendation_coverage(
    spark: SparkSession, data_dir: str, *, style: SongStyle = "token", n: int = TOP_K
) -> DataFrame:
    """Report catalog coverage and the number of listeners with recommendations per cluster."""
    workspace = Workspace(spark, data_dir)
    model = inputs.saved_model(workspace)
    entries = inputs.read_library_entries(workspace)
    clustered = inputs.read_track_clusters(workspace, model)
    recommendations = recommend.recommend_from_libraries(entries, clustered, style, n)
    return taste.compute_coverage(recommendations, clustered, len(model.centers))


def genre_cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affinity between listeners' declared genres and their libraries' clusters."""
    workspace = Workspace(spark, data_dir)
    listeners = deduplicate_listeners(workspace.read("listeners"))
    owned = recommend.get_owned_tracks(inputs.read_library_entries(workspace))
    return taste.compute_genre_affinity(
        listeners, owned, inputs.clustered_catalog(workspace)
    )
