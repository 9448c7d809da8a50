"""Track popularity, personalized recommendations and offline evaluation from the play log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from tonegrove.defaults import TOP_K
from tonegrove.operators.libraries import filter_valid_actions
from tonegrove.operators.recommend import (
    collect_track_lists,
    cluster_lists,
    parse_song_track_ids,
    with_clusters,
)
from tonegrove.runtime import materialize, shuffle_partitions, create_small_dataframe
from tonegrove.skew import join_lookup, join_materialized, number_rows, top_per_group

# HyperLogLog sketches use 2 ** 12 registers: exact for small audiences, else about 1.6% error.
HLL_LG_CONFIG_K = 12

# Id of the chart that ranks all tracks. Per-cluster charts use their cluster id.
OVERALL_CHART_ID = -1

# Extra candidates to read beyond a chart's top n, to make up for tracks already heard.
CHART_HEAD_MARGIN = 64

# Maximum chart positions exploded from one row, so a large history is spread over many tasks.
POSITIONS_PER_ROW = 4096


def extract_track_plays(actions: DataFrame) -> DataFrame:
    """Return signed-in plays whose song parses to a track id, adding `track_id`."""
    return parse_song_track_ids(filter_valid_actions(actions, "play"))


def count_track_audiences(plays: DataFrame) -> DataFrame:
    """Count distinct listeners (`n_emails`) and distinct plays (`n_plays`) per track."""
    counts = expr("count(DISTINCT email) AS n_emails"), expr(
        "count(DISTINCT seq) AS n_plays"
    )
    return plays.groupBy("track_id").agg(*counts)


def estimate_track_audiences(plays: DataFrame) -> DataFrame:
    """Return each track's HyperLogLog estimate of `n_emails` and its first and last play times."""
    return plays.groupBy("track_id").agg(
        hll_sketch_estimate(hll_sketch_agg("email", HLL_LG_CONFIG_K)).alias("n_emails"),
        F.min("acted_at").alias("first_played_at"),
        F.max("acted_at").alias("last_played_at"),
    )


def split_history(plays: DataFrame, cutoff: str) -> DataFrame:
    """Split distinct (`email`, `track_id`) pairs by their `first_played_at` time.

    Pairs first played before `cutoff` are flagged `in_history`. The rest are held-out targets.
    """
    pairs = plays.groupBy("email", "track_id").agg(
        F.min("acted_at").alias("first_played_at")
    )
    return split_pairs(pairs, cutoff)


def split_pairs(pairs: DataFrame, cutoff: str) -> DataFrame:
    """Set `in_history` on the pairs from `split_history` using the given `cutoff`."""
    is_before_cutoff = col("first_played_at") < lit(cutoff).cast("timestamp_ntz")
    return pairs.withColumn("in_history", is_before_cutoff)


def with_popularity(clustered: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each catalog track with `n_histories`, the number of histories that contain it."""
    history_counts = pairs.filter("in_history").groupBy("track_id").count()
    joined = clustered.join(history_counts, "track_id", "left")
    return joined.selectExpr(
        "cluster_id", "track_id", "coalesce(count, 0) AS n_histories"
    )


def get_favourite_clusters(history: DataFrame) -> DataFrame:
    """Return each email's most frequent cluster (`chart`) and total track count (`n_heard`)."""
    return (
        history.groupBy("email", "cluster_id")
        .count()
        .groupBy("email")
        .agg(
            expr("min(struct(-count, cluster_id)).cluster_id AS chart"),
            expr("sum(count) AS n_heard"),
        )
    )


def build_charts(
    history: DataFrame, listeners: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Rank tracks by descending popularity: `chart`, `track_id`, `n_histories` and 0-based `pos`.

    A cluster's chart covers all tracks heard by the `listeners` who favour that cluster, including
    tracks from other clusters. The overall chart counts all listeners and covers the full catalog.
    Overall popularity also breaks ties in the cluster charts.
    """
    votes = join_lookup(
        history.select("email", "track_id"), listeners.drop("n_heard"), ["email"]
    )
    both_charts = f"explode(array(chart, {OVERALL_CHART_ID})) AS chart"
    popularity = (
        votes.selectExpr(both_charts, "track_id", "1 AS vote")
        .union(catalog.selectExpr(str(OVERALL_CHART_ID), "track_id", "0"))
        .groupBy("chart", "track_id")
        .agg(F.sum("vote").alias("n_histories"))
        .withColumn(
            "overall", F.max("n_histories").over(Window.partitionBy("track_id"))
        )
    )
    order = [-col("n_histories"), -col("overall"), "track_id"]
    return number_rows(popularity, ["chart"], order).drop("overall")


def recommend_from_cluster_charts(
    listeners: DataFrame, charts: DataFrame, history: DataFrame, n: int = TOP_K
) -> DataFrame:
    """Recommend the top `n` unheard tracks of each email's chart, padding from the overall chart.

    The top of the chart suffices for most listeners. Full histories are shuffled only for the rest.
    """
    history = history.select("email", "track_id")
    candidates = materialize(_with_unheard_top_tracks(listeners, charts, history, n))
    complete = candidates.filter(f"size(unheard) = {n}").selectExpr(
        "email", "posexplode(unheard)"
    )
    complete = complete.selectExpr("email", "pos + 1 AS rank", "col AS track_id")
    remaining = candidates.filter(f"size(unheard) < {n}").drop("unheard")
    max_heard = remaining.agg(F.max("n_heard")).first()[0]
    if max_heard is None:
        return complete

    # A chart contains its listeners' full histories, so its length shows if n tracks are unheard.
    lengths = charts.groupBy("chart").agg(count("*").alias("length"))
    too_short = f"length < n_heard + {n} AND chart <> {OVERALL_CHART_ID}"
    chart_ids = expr(
        f"explode(IF({too_short}, array(chart, {OVERALL_CHART_ID}), array(chart)))"
    )
    listener_charts = remaining.join(broadcast(lengths), "chart").withColumn(
        "chart", chart_ids
    )
    pruned_charts = charts.filter(col("pos") < max_heard + n)
    remaining_history = join_materialized(
        history, remaining.select("email"), ["email"], "left_semi"
    )
    return complete.union(
        _first_unheard(
            listener_charts.drop("length"), pruned_charts, remaining_history, n
        )
    )


def recommend_most_popular(
    listeners: DataFrame, charts: DataFrame, history: DataFrame, n: int = TOP_K
) -> DataFrame:
    """Recommend each email's top `n` unheard tracks from the overall chart, as a baseline."""
    return recommend_from_cluster_charts(
        listeners.withColumn("chart", lit(OVERALL_CHART_ID)), charts, history, n
    )


def _with_unheard_top_tracks(
    listeners: DataFrame, charts: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Add `unheard`: up to `n` unheard tracks from the top of each listener's chart, in rank order.

    Only the top of each chart is used, so the collected arrays stay small for any catalog size.
    """
    ordered_ids = expr(
        "sort_array(collect_list(struct(pos, track_id))).track_id AS head"
    )
    top_tracks = charts.filter(col("pos") < n + CHART_HEAD_MARGIN)
    heard = history.join(
        broadcast(top_tracks.select("track_id")), "track_id", "left_semi"
    )
    heard = heard.groupBy("email").agg(collect_set("track_id").alias("heard"))
    unheard = expr(
        f"slice(array_except(head, coalesce(heard, array())), 1, {n}) AS unheard"
    )
    return (
        listeners.join(heard, "email", "left")
        .join(broadcast(top_tracks.groupBy("chart").agg(ordered_ids)), "chart")
        .select(*listeners.columns, unheard)
    )


def _first_unheard(
    readers: DataFrame, charts: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` unheard tracks per email from the charts assigned in `readers`.

    Only a chart's first `n + n_heard` positions are needed, since at most `n_heard` are excluded.
    """
    last_pos = f"n_heard + {n - 1}"
    positions = f"explode(sequence(start, least(start + {POSITIONS_PER_ROW - 1}, {last_pos}))) AS pos"
    lookup_keys = (
        readers.selectExpr(
            "*", f"explode(sequence(0L, {last_pos}, {POSITIONS_PER_ROW})) AS start"
        )
        .repartition(shuffle_partitions(readers.sparkSession), "email", "start")
        .selectExpr("email", "chart", positions)
    )
    sort_key = f"IF(chart = {OVERALL_CHART_ID}, {2**62}, 0) + pos AS place"
    candidates = join_lookup(lookup_keys, charts.drop("n_histories"), ["chart", "pos"])
    unheard = (
        candidates.selectExpr("email", "track_id", sort_key)
        .union(history.selectExpr("email", "track_id", "-1"))
        .groupBy("email", "track_id")
        .agg(F.min("place").alias("place"))
        .filter("place >= 0")
    )
    return top_per_group(unheard, ["email"], ["place"], n).select(
        "email", "rank", "track_id"
    )


def _union_by_method(dfs_by_method: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (
        df.withColumn("method", lit(method)) for method, df in dfs_by_method.items()
    )
    return reduce(lambda left, right: left.unionByName(right), labelled)


def count_hits(recommendations: Mapping[str, DataFrame], pairs: DataFrame) -> DataFrame:
    """Count recommendations (`n_recommended`) and hits (`n_targets_found`) per `method`."""
    targets = pairs.filter("NOT in_history").select("email", "track_id", "in_history")
    joined = _union_by_method(recommendations).join(
        targets, ["email", "track_id"], "left"
    )
    counts = count("*").alias("n_recommended"), count("in_history").alias(
        "n_targets_found"
    )
    return joined.groupBy("method").agg(*counts)


def compute_list_hit_rates(
    pairs: DataFrame, clustered: DataFrame, n: int = TOP_K
) -> DataFrame:
    """Compute hit rates on held-out plays for the lowest-id and most-heard cluster lists.

    Only emails with both a history and targets are evaluated. Recommendation counts are derived
    from the list lengths, without materializing the recommendations.
    """
    by_popularity = [-col("n_histories"), "track_id"]
    most_heard = top_per_group(
        with_popularity(clustered, pairs), ["cluster_id"], by_popularity, n
    )
    methods = {
        "lowest_ids": cluster_lists(clustered, n),
        "most_heard": collect_track_lists(most_heard),
    }
    per_cluster = (
        with_clusters(pairs, clustered)
        .join(broadcast(_union_by_method(methods)), "cluster_id")
        .withColumn("listed", expr("array_contains(track_ids, track_id)"))
        .groupBy("method", "email", "cluster_id")
        .agg(
            expr("bool_or(in_history) AS seeded"),
            expr("bool_or(NOT in_history) AS has_target"),
            expr(
                "max(size(track_ids)) - count_if(listed AND in_history) AS n_recommended"
            ),
            expr("count_if(listed AND NOT in_history) AS n_hits"),
        )
    )
    per_email = per_cluster.groupBy("method", "email").agg(
        expr("bool_or(seeded) AND bool_or(has_target) AS judged"),
        expr("sum(IF(seeded, n_recommended, 0)) AS n_recommended"),
        expr("sum(IF(seeded, n_hits, 0)) AS n_hits"),
    )
    totals = (
        per_email.filter("judged")
        .groupBy("method")
        .agg(
            expr("count(*) AS n_emails"),
            expr("sum(n_recommended) AS n_recommended"),
            expr("sum(n_hits) AS n_hits"),
            expr("count_if(n_hits > 0) / count(*) AS hit_rate"),
        )
    )
    names = create_small_dataframe(
        pairs.sparkSession, [(name,) for name in methods], "method string"
    )
    return names.join(totals, "method", "left").fillna(
        0, ["n_emails", "n_recommended", "n_hits"]
    )
