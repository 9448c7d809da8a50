"""Libraries stored as one row per entry: `email`, `pos`, `song`, `origin` and the action's `seq`.

A shared account can accumulate millions of entries. Rows can be distributed across partitions,
whereas an array in the listener's document would have to be processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    min_by,
    sort_array,
    struct,
    when,
)

from tonegrove.functions.accounts import is_signed_in
from tonegrove.functions.identifiers import parse_song_id, song_style
from tonegrove.operators.accounts import deduplicate_listeners
from tonegrove.skew import join_lookup, number_rows

# Maximum number of library entries in one dump record.
ENTRIES_PER_RECORD = 10_000


def explode_libraries(documents: DataFrame) -> DataFrame:
    """Explode each listener's `music` into entries, preserving order, duplicates and nulls."""
    songs = deduplicate_listeners(documents).selectExpr(
        "email", "posexplode(music) AS (pos, song)"
    )
    return songs.selectExpr(
        "email",
        "bigint(pos) AS pos",
        "song",
        "'stored' AS origin",
        "bigint(NULL) AS seq",
    )


def with_music(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Collect entries into each listener's `music` array; the inverse of `explode_libraries`.

    Large libraries are chunked to bound the array size. Chunks after the first become continuation
    records with only `doc_id`, `email`, `music` and the chunk's start position, `music_from`.
    """
    chunk_start = expr(f"pos - pos % {ENTRIES_PER_RECORD} AS music_from")
    songs = sort_array(collect_list(struct("pos", "song")))["song"].alias("songs")
    doc_ids = documents.groupBy("email").agg(F.min("doc_id").alias("doc_id"))
    chunks = entries.groupBy("email", chunk_start).agg(songs).join(doc_ids, "email")
    primary = documents.join(
        chunks.filter("music_from = 0"), ["email", "doc_id"], "left"
    )
    primary = primary.withColumn("music", coalesce("songs", "music")).select(
        *documents.columns
    )
    continuations = chunks.filter("music_from > 0").withColumnRenamed("songs", "music")
    return primary.unionByName(continuations, allowMissingColumns=True)


def filter_valid_actions(actions: DataFrame, *kinds: str) -> DataFrame:
    """Keep signed-in actions of the given kinds with a non-null song, without deduplicating."""
    return actions.filter(col("kind").isin(*kinds) & is_signed_in("email")).filter(
        "song IS NOT NULL"
    )


def drop_actions_before_signup(actions: DataFrame, documents: DataFrame) -> DataFrame:
    """Drop actions that precede their listener's sign-up."""
    signups = documents.filter("signup_seq IS NOT NULL").select("email", "signup_seq")
    joined = join_lookup(actions, signups, ["email"], "left")
    return joined.filter("signup_seq IS NULL OR seq > signup_seq").drop("signup_seq")


def build_new_entries(
    entries: DataFrame, actions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build the entries that valid `actions` append to the listeners' libraries.

    An addition always appends. A play appends only if its song is absent at that point: the song is
    not stored and the play is the first action on it. This avoids replaying actions sequentially.
    Additions are idempotent: one whose seq is already on an entry is skipped.
    """
    applied_seq = "IF(origin = 'add', seq, NULL) AS seq"
    events = entries.selectExpr(
        "email", "song", applied_seq, "'held' AS kind"
    ).unionByName(actions.select("email", "song", "seq", "kind"))
    in_library = expr("bool_or(kind = 'held') AS held")
    plays = (
        events.groupBy("email", "song")
        .agg(
            in_library,
            expr("min(seq) AS seq"),
            expr("min(IF(kind = 'play', seq, NULL)) AS played"),
        )
        .filter("NOT held AND seq = played")
        .selectExpr("email", "song", "seq", "'play' AS origin")
    )
    additions = (
        events.filter("kind <> 'play' AND seq IS NOT NULL")
        .groupBy("email", "song", "seq")
        .agg(in_library)
        .filter("NOT held")
        .selectExpr("email", "song", "seq", "'add' AS origin")
    )
    return assign_append_positions(
        plays.unionByName(additions), lengths(entries, documents), actions
    )


def lengths(entries: DataFrame, documents: DataFrame | None = None) -> DataFrame:
    """Return each library's `length`, including empty libraries if `documents` is given."""
    bounds = entries.selectExpr("email", "pos + 1 AS length")
    bounds = (
        bounds
        if documents is None
        else bounds.union(documents.selectExpr("email", "0L"))
    )
    return bounds.groupBy("email").agg(F.max("length").alias("length"))


def assign_append_positions(
    new_entries: DataFrame, library_lengths: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Assign `pos` to new entries, starting at their library's `length`; drop unknown emails.

    `source` is a cheaper DataFrame upstream of `new_entries`, used to detect skewed email keys.
    """
    joined = join_lookup(new_entries, library_lengths, ["email"], source=source)
    numbered = number_rows(joined, ["email"], ["seq", "song"])
    return numbered.selectExpr("email", "length + pos AS pos", "song", "origin", "seq")


def compute_library_stats(entries: DataFrame) -> DataFrame:
    """Return `n_songs` and `last_song` for each email that has entries."""
    aggregations = expr("count(*) AS n_songs"), expr("max_by(song, pos) AS last_song")
    return entries.groupBy("email").agg(*aggregations)


def describe_songs(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile each song string: id style, track id, catalog match, entry and listener counts."""
    songs = (
        entries.filter("song IS NOT NULL")
        .groupBy("song")
        .agg(
            expr("count(*) AS n_entries"), expr("count(DISTINCT email) AS n_listeners")
        )
        .withColumns({"style": song_style("song"), "track_id": parse_song_id("song")})
    )
    catalog_ids = catalog.selectExpr("track_id", "true AS known")
    return join_lookup(songs, catalog_ids, ["track_id"], "left").selectExpr(
        "song",
        "style",
        "track_id",
        "known IS NOT NULL AS in_catalog",
        "n_entries",
        "n_listeners",
    )


def merge_actions(existing_entries: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the entries to upsert for `actions`, which may be late or duplicated.

    `existing_entries` are the entries for the actions' songs. New entries have a null `pos`. An
    earlier play overwrites the entry created by a later play. So does an earlier addition, since
    the later play would have been a no-op. Each song therefore ends up with as many copies as if
    the actions had been applied in seq order.
    """
    keys = ["email", "song"]
    applied = existing_entries.filter("origin = 'add'").select(*keys, "seq")
    additions = actions.filter("kind = 'add'").select(*keys, "seq").subtract(applied)
    events = (
        existing_entries.select(*keys, "seq", "origin", "pos")
        .union(additions.selectExpr("*", "'new_add'", "NULL"))
        .union(
            actions.filter("kind = 'play'").selectExpr(
                *keys, "seq", "'new_play'", "NULL"
            )
        )
    )
    first_events = events.groupBy(*keys).agg(
        F.min("seq").alias("seq"),
        min_by("origin", struct("seq", col("origin").startswith("new"))).alias(
            "origin"
        ),
        F.min(when(col("origin") == "play", col("pos"))).alias("pos"),
        bool_or(isnull("seq")).alias("was_stored"),
    )
    is_change = "origin = 'new_play' OR (origin = 'new_add' AND pos IS NOT NULL)"
    first_events = first_events.filter(f"NOT was_stored AND ({is_change})")
    first_events = first_events.selectExpr(
        *keys, "seq", "replace(origin, 'new_') AS origin", "pos"
    )
    remaining_additions = additions.join(first_events, [*keys, "seq"], "left_anti")
    return first_events.union(remaining_additions.selectExpr("*", "'add'", "NULL"))


def count_song_copies(entries: DataFrame) -> DataFrame:
    """Return `copies` and `first_seq` per email and song; `first_seq` is null for stored songs."""
    first_seq = expr("IF(bool_or(seq IS NULL), NULL, min(seq)) AS first_seq")
    songs = entries.filter("song IS NOT NULL").groupBy("email", "song")
    return songs.agg(count("*").alias("copies"), first_seq)
