"""Cluster-based recommendations: each seed track yields the lowest track ids in its cluster.

There are only a few clusters, so large tables are never shuffled by cluster. The catalog is first
reduced to one short list per cluster, and those lists are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    sort_array,
    transform,
)

from tonegrove.defaults import TOP_K
from tonegrove.functions.identifiers import (
    SongStyle,
    parse_song_id,
    requested_track,
    track_filename,
)
from tonegrove.operators.shapes import with_column_evaluated_once
from tonegrove.skew import join_lookup, number_rows, top_per_group


def get_top_tracks(clustered: DataFrame, n: int = TOP_K, *extra_cols: str) -> DataFrame:
    """Return the `n` lowest track ids per cluster, with their `rank` and any `extra_cols`."""
    members = clustered.select("cluster_id", "track_id", *extra_cols)
    return top_per_group(members, ["cluster_id"], ["track_id"], n)


def with_list_details(recommendations: DataFrame, top_tracks: DataFrame) -> DataFrame:
    """Add the extra columns from `get_top_tracks`, whose result is small enough to broadcast."""
    return recommendations.join(broadcast(top_tracks), ["cluster_id", "track_id"])


def collect_track_lists(top_tracks: DataFrame) -> DataFrame:
    """Aggregate the top tracks into one row per cluster, with `track_ids` sorted ascending.

    The result is bounded by cluster count times list length regardless of catalog size, so it is
    safe to broadcast.
    """
    track_ids = sort_array(collect_list("track_id")).alias("track_ids")
    return top_tracks.groupBy("cluster_id").agg(track_ids)


def cluster_lists(clustered: DataFrame, n: int = TOP_K) -> DataFrame:
    """Return one row per non-empty cluster with its `n` lowest `track_ids`."""
    return collect_track_lists(get_top_tracks(clustered, n))


def rank_cluster_members(
    clustered: DataFrame, cluster_id: int | None = None
) -> DataFrame:
    """Rank the tracks of one cluster, or of every cluster, by distance to the centroid (`pos`)."""
    members = clustered.select("cluster_id", "track_id", "sq_distance")
    if cluster_id is not None:
        members = members.filter(col("cluster_id") == cluster_id)
    ranked = number_rows(members, ["cluster_id"], ["sq_distance", "track_id"])
    return ranked.select("cluster_id", "pos", "track_id", "sq_distance")


def recommend_for_seeds(seeds: DataFrame, cluster_lists: DataFrame) -> DataFrame:
    """Explode each seed into one row per `rank` and `track_id` in its cluster's list."""
    joined = seeds.join(broadcast(cluster_lists), "cluster_id")
    joined = joined.selectExpr("*", "posexplode(track_ids) AS (i, track_id)")
    return joined.withColumn("rank", expr("i + 1")).drop("i", "track_ids")


def recommend_for_every_track(clustered: DataFrame, n: int = TOP_K) -> DataFrame:
    """Return recommendations with every track as a seed. The seed itself is not excluded.

    Each partition is sorted by seed, so lookups on the written output can skip pages.
    """
    seeds = clustered.selectExpr("track_id AS seed_id", "cluster_id")
    seeds = seeds.sortWithinPartitions("seed_id")
    recommendations = recommend_for_seeds(seeds, cluster_lists(clustered, n))
    return recommendations.select("seed_id", "rank", "cluster_id", "track_id")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated valid requests with their parsed numeric `track_id`."""
    parsed = with_column_evaluated_once(
        requests, "track_id", requested_track("track_id")
    )
    return (
        parsed.filter("track_id IS NOT NULL")
        .select("request_id", "track_id")
        .distinct()
    )


def parse_song_track_ids(songs: DataFrame, style: SongStyle = "any") -> DataFrame:
    """Parse `song` into `track_id` and drop unparseable rows. The track need not exist."""
    parsed = with_column_evaluated_once(songs, "track_id", parse_song_id("song", style))
    return parsed.filter("track_id IS NOT NULL")


def get_owned_tracks(entries: DataFrame, style: SongStyle = "any") -> DataFrame:
    """Return the distinct (`email`, `track_id`) pairs in the library entries."""
    return parse_song_track_ids(entries, style).select("email", "track_id").distinct()


def with_clusters(df: DataFrame, clustered: DataFrame, how: str = "inner") -> DataFrame:
    """Add `cluster_id` using a skew-tolerant join on `track_id`."""
    return join_lookup(
        df, clustered.select("track_id", "cluster_id"), ["track_id"], how
    )


def build_candidate_lists(
    owned_tracks: DataFrame, clustered: DataFrame, cluster_lists: DataFrame
) -> DataFrame:
    """Return `n_seeds`, `track_ids` and `owned_ids` per listener and cluster they own tracks in.

    `owned_ids` is limited to the cluster's list, so row size is bounded regardless of library size.
    """
    listed_id_expr = "IF(array_contains(track_ids, track_id), track_id, NULL)"
    return (
        with_clusters(owned_tracks, clustered)
        .join(broadcast(cluster_lists), "cluster_id")
        .groupBy("email", "cluster_id")
        .agg(
            expr("count(*) AS n_seeds"),
            expr(f"collect_set({listed_id_expr}) AS owned_ids"),
        )
        .join(broadcast(cluster_lists), "cluster_id")
    )


def candidates(candidate_lists: DataFrame) -> DataFrame:
    """Return one row per listener and candidate track, with an `owned` flag."""
    return candidate_lists.selectExpr("*", "explode(track_ids) AS track_id").selectExpr(
        "email",
        "track_id",
        "cluster_id",
        "n_seeds",
        "array_contains(owned_ids, track_id) AS owned",
    )


def exclude_owned_tracks(candidate_lists: DataFrame) -> DataFrame:
    """Return the candidate tracks that the listener does not own. Lists are not backfilled."""
    unowned_expr = "explode(array_except(track_ids, owned_ids)) AS track_id"
    return candidate_lists.selectExpr("email", unowned_expr, "cluster_id")


def recommend_from_libraries(
    entries: DataFrame, clustered: DataFrame, style: SongStyle, n: int = TOP_K
) -> DataFrame:
    """Return one row per listener and recommended track, with its cluster."""
    owned_tracks = parse_song_track_ids(entries, style).select("email", "track_id")
    return exclude_owned_tracks(
        build_candidate_lists(owned_tracks, clustered, cluster_lists(clustered, n))
    )


def summarize_libraries(
    songs: DataFrame,
    clustered: DataFrame,
    cluster_lists: DataFrame,
    join: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Aggregate `songs` into one bounded-size row per email that determines its recommendations.

    Each row has the `cluster_ids` in which the listener owns tracks, and the `listed_ids` they own.
    `join` is the function from `skew` used to join the songs to the catalog.
    """
    parsed = parse_song_track_ids(songs).select("email", "track_id")
    owned_tracks = join(
        parsed, clustered.select("track_id", "cluster_id"), ["track_id"]
    )
    listed_id_expr = "IF(array_contains(track_ids, track_id), track_id, NULL)"
    agg_exprs = (
        "collect_set(cluster_id) AS cluster_ids",
        f"collect_set({listed_id_expr}) AS listed_ids",
    )
    return (
        owned_tracks.join(broadcast(cluster_lists), "cluster_id")
        .groupBy("email")
        .agg(*map(expr, agg_exprs))
    )


def merge_summaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two sets of library summaries, taking the union of their ids per email."""
    merged_arrays = [
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("cluster_ids", "listed_ids")
    ]
    return existing.unionByName(updates).groupBy("email").agg(*merged_arrays)


def recommend_from_summaries(
    summaries: DataFrame, cluster_lists: DataFrame
) -> DataFrame:
    """Return one row per email and recommended track."""
    owned_clusters = summaries.selectExpr(
        "email", "explode(cluster_ids) cluster_id", "listed_ids owned_ids"
    )
    return exclude_owned_tracks(
        owned_clusters.join(broadcast(cluster_lists), "cluster_id")
    )


def with_recommended_files(
    listeners: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Set each listener's `recommendations` column to the file names of their recommended tracks.

    The array may be empty, and is bounded by the combined size of all cluster lists.
    """
    ids_by_email = recommendations.groupBy("email").agg(
        sort_array(collect_list("track_id")).alias("ids")
    )
    filenames = transform(
        coalesce("ids", array()), lambda track_id: track_filename(track_id)
    )
    return (
        listeners.join(ids_by_email, "email", "left")
        .withColumn("recommendations", filenames)
        .drop("ids")
    )


def compute_recommendation_spans(
    additions: DataFrame, clustered: DataFrame, cluster_lists: DataFrame
) -> DataFrame:
    """Return, per email, the seq intervals (`spans`) in which each track is recommended.

    `additions` gives the seq (`since`) at which an email added a `track_id` to its library. A track
    is recommended from the first addition in its cluster `until` the track itself is added, which
    is null if that never happens. Spans are sorted by track id.
    """
    listed_entry_expr = (
        "IF(array_contains(track_ids, track_id), struct(track_id, since), NULL)"
    )
    per_cluster = (
        with_clusters(
            additions.groupBy("email", "track_id").agg(expr("min(since) since")),
            clustered,
        )
        .join(broadcast(cluster_lists), "cluster_id")
        .groupBy("email", "track_ids")
        .agg(
            expr("min(since) since"),
            expr(f"map_from_entries(collect_list({listed_entry_expr})) owned"),
        )
    )
    spans = expr(
        "transform(track_ids, id -> struct(id AS track_id, since, owned[id] AS until))"
    )
    return per_cluster.groupBy("email").agg(
        sort_array(flatten(collect_list(spans))).alias("spans")
    )
