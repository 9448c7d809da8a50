"""Serving pipeline on one listener store: apply web logs, publish and consume plays, and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct

from tonegrove.operators import accounts, messages
from tonegrove.plans.listener_store import apply_logs, read_current_documents
from tonegrove.runtime import run_concurrently
from tonegrove.sources.documents import Collection
from tonegrove.sources.schemas import LISTENER_DUMP
from tonegrove.sources.topics import Topic
from tonegrove.sources.workspace import Workspace
from tonegrove.streaming.activity import publish_activity
from tonegrove.streaming.listeners import listener_table, touched_listeners
from tonegrove.streaming.runner import Stream, upsert


def run_listener_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply the web logs, publish and consume plays through the topic, and export the listeners.

    Logs are read from `data_dir`. The store is in `out_dir` and is initialized from `data_dir`.
    Plays are published to `topic`, which defaults to the `activity_topic` directory. The consumer
    sets each listener's `recommendations` to the last song they played since signing up, and with
    `every` it runs until stopped. Replaces `listener_dump` and returns it with one row per
    `email`, `field` and `pos`.
    """
    workspace = Workspace(spark, data_dir, out_dir, resumes=True)
    job_name = "run_listener_service"
    topic = topic or Topic(f"{workspace.out_dir}/activity_topic")
    checkpoint = checkpoint or workspace.checkpoint(job_name)

    def publish_plays() -> None:
        options = {"sink": topic, "checkpoint": f"{checkpoint}/publisher"}
        publish_activity(spark, data_dir, workspace.out_dir, **options)

    run_concurrently(spark, lambda: apply_logs(workspace), publish_plays)
    listener_store = listener_table(workspace)
    rejects_table = workspace.table(f"rejected_messages/{job_name}")

    def consume_batch(decoded_df: DataFrame, tag: str) -> None:
        # The broker orders records by arrival, so each record carries its log order in `seq`.
        plays_df = decoded_df.filter("status = 'ok'").withColumn(
            "seq", coalesce("seq", "msg_offset")
        )
        latest_df = plays_df.groupBy("email").agg(
            F.max(struct("seq", "song")).alias("play")
        )
        is_newer_play = "coalesce(play.seq > greatest(signup_seq, play_seq), true)"
        column_updates = {
            "recommendations": array("play.song"),
            "play_seq": col("play.seq"),
        }
        changes_df = (
            touched_listeners(listener_store, plays_df)
            .join(latest_df, "email")
            .filter(is_newer_play)
        )
        run_concurrently(
            spark,
            lambda: upsert(listener_store, changes_df.withColumns(column_updates), tag),
            lambda: rejects_table.append(
                messages.filter_invalid_records(decoded_df), tag
            ),
        )

    stream = Stream(workspace, f"{checkpoint}/consumer", every)
    stream.run(messages.decode_records(stream.plays(topic)), consume_batch)

    dump = Collection(LISTENER_DUMP, f"{workspace.out_dir}/listener_dump")
    dump.replace(read_current_documents(workspace))
    return accounts.unpivot_listener_fields(dump.read(spark))
