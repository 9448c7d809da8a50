"""Jobs that read the listener store and update it from the web logs.

The store has two tables. `listeners` holds the documents. `libraries` has one row per library entry
and, once written, supersedes the documents' `music` field, which keeps its imported value.

An update reads the snapshot in `data_dir` and writes the next one to `out_dir`. The two may be
the same directory, in which case reapplying a log is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tonegrove.functions.accounts import is_signed_in
from tonegrove.operators import accounts, libraries
from tonegrove.operators.messages import encode_plays
from tonegrove.plans import inputs
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.sources.documents import Collection
from tonegrove.sources.schemas import LISTENER_DUMP
from tonegrove.sources.topics import Topic
from tonegrove.sources.workspace import Workspace


def read_current_documents(workspace: Workspace) -> DataFrame:
    """Return the listener documents with their current library songs, as dump records."""
    documents = workspace.read("listeners")
    library_table = workspace.stored_input("libraries")
    return (
        libraries.with_music(documents, library_table.read())
        if library_table.exists()
        else documents
    )


def snapshot_listener_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: Collection | None = None,
    store_format: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export all listener documents, omitting null fields, and return the written records.

    Reads from the collection `source` if given, otherwise from the store with current libraries.
    A very large library is split across several records of the same document. Overwrites
    `listener_dump` in `store_format` (JSON Lines by default).
    """
    workspace = Workspace(spark, data_dir, out_dir)
    dump_dir = f"{workspace.out_dir}/listener_dump"
    dump = Collection(LISTENER_DUMP, dump_dir, store_format, options or {})
    dump.replace(source.read(spark) if source else read_current_documents(workspace))
    return dump.read(spark).drop("music_from")


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of every listener who appears in `library_actions`."""
    workspace = Workspace(spark, data_dir)
    return accounts.get_active_profiles(
        workspace.read("listeners"), workspace.read("library_actions")
    )


def listener_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listener's songs with their library positions, including duplicates."""
    return inputs.read_library_entries(Workspace(spark, data_dir)).select(
        "email", "pos", "song"
    )


def unregistered_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity from emails with no matching listener, whose updates are being dropped."""
    read = Workspace(spark, data_dir).read
    return accounts.summarize_unregistered_activity(
        read("library_actions"), read("genre_changes"), read("listeners")
    )


def validate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sign-up's required fields, email format, password and email uniqueness."""
    read = Workspace(spark, data_dir).read
    signups = accounts.assign_signup_status(read("signups"), read("listeners"))
    return signups.select("seq", "email", "status")


def apply_signups(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the documents with new listeners added, and the rejected sign-ups."""
    documents = workspace.read("listeners")
    signups = materialize(
        accounts.assign_signup_status(workspace.read("signups"), documents)
    )
    return accounts.with_new_listeners(documents, signups), signups.filter(
        "status <> 'accepted'"
    )


def _summarize_listeners(documents: DataFrame, entries: DataFrame) -> DataFrame:
    listeners = accounts.deduplicate_listeners(documents)
    return listeners.join(
        libraries.compute_library_stats(entries), "email", "left"
    ).selectExpr(
        "email",
        "name",
        "birthday",
        "is_new",
        "coalesce(genres, array()) AS genres",
        "coalesce(n_songs, 0) AS n_songs",
        "last_song",
    )


def register_listeners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a listener for each accepted sign-up. Writes `listeners` and `rejected_signups`."""
    workspace = Workspace(spark, data_dir, out_dir)
    documents, rejected_signups = apply_signups(workspace)
    workspace.save_all(listeners=documents, rejected_signups=rejected_signups)
    return _summarize_listeners(
        documents, inputs.read_library_entries(workspace)
    ).selectExpr(
        "email", "name", "birthday", "is_new", "n_songs", "size(genres) AS n_genres"
    )


def set_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each listener's latest record in `genre_changes`. Writes `listeners`."""
    workspace = Workspace(spark, data_dir, out_dir)
    documents = workspace.read("listeners")
    genre_changes = workspace.read("genre_changes")
    updated_documents = workspace.save(
        "listeners", accounts.apply_genre_changes(documents, genre_changes)
    )
    return accounts.deduplicate_listeners(updated_documents).selectExpr(
        "email", "genres", "genres_seq AS seq"
    )


def _extend_libraries(
    workspace: Workspace, actions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Write the next `libraries` snapshot. In-place updates only need to append the new entries."""
    entries = inputs.read_library_entries(workspace)
    table = workspace.table("libraries")
    new_entries = libraries.build_new_entries(entries, actions, documents)
    if workspace.in_place and table.exists():
        table.append(new_entries)
        return table.read()
    return table.replace(entries.unionByName(new_entries))


def _apply_actions(workspace: Workspace, *action_kinds: str) -> DataFrame:
    actions = libraries.filter_valid_actions(
        workspace.read("library_actions"), *action_kinds
    )
    return _extend_libraries(workspace, actions, workspace.read("listeners"))


def append_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append explicitly added songs, even if already in the library. Writes `libraries`."""
    return _apply_actions(Workspace(spark, data_dir, out_dir), "add").drop("origin")


def replay_library(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply plays and additions in arrival order. Writes `libraries`."""
    return _apply_actions(Workspace(spark, data_dir, out_dir), "play", "add")


def record_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sink: Topic | None = None,
) -> DataFrame:
    """Publish each signed-in play, and add its song to the listener's library if it is absent.

    Writes `libraries` and `delivery_report`. Messages go to `sink`, by default the `activity_topic`
    directory. For a directory sink, plays that were already published are skipped.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sink = sink or Topic(f"{workspace.out_dir}/activity_topic")

    def publish_plays() -> None:
        plays = libraries.filter_valid_actions(
            workspace.read("library_actions"), "play"
        )
        records = encode_plays(plays.distinct())
        if sink.is_folder:
            records = records.join(sink.read(spark).select("seq"), "seq", "left_anti")
        records = materialize(records)
        sink.publisher(spark)(records, None)
        workspace.report(
            "delivery_report", records.selectExpr("count(*) AS n_delivered")
        )

    entries, _ = run_concurrently(
        spark, lambda: _apply_actions(workspace, "play"), publish_plays
    )
    return entries.drop("origin")


def replay_listener_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay sign-ups, genre changes, plays and additions as if sequentially in arrival order.

    Writes `listeners`, `libraries` and `rejected_signups`.
    """
    return _summarize_listeners(*apply_logs(Workspace(spark, data_dir, out_dir)))


def apply_logs(workspace: Workspace) -> list[DataFrame]:
    """Apply all web logs, write the updated store and return its documents and library entries."""
    listeners, rejected_signups = apply_signups(workspace)
    genre_changes = workspace.read("genre_changes").filter(is_signed_in("email"))

    def update_documents() -> DataFrame:
        documents = materialize(accounts.apply_genre_changes(listeners, genre_changes))
        workspace.save_all(listeners=documents, rejected_signups=rejected_signups)
        return documents

    def update_libraries() -> DataFrame:
        actions = libraries.filter_valid_actions(
            workspace.read("library_actions"), "play", "add"
        )
        return _extend_libraries(
            workspace,
            libraries.drop_actions_before_signup(actions, listeners),
            listeners,
        )

    return run_concurrently(workspace.spark, update_documents, update_libraries)
