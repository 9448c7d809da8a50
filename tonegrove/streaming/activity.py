"""Activity topic jobs: publish and decode plays, generate recommendations and count plays."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, lit

from tonegrove.defaults import TOP_K
from tonegrove.functions.identifiers import parse_song_id
from tonegrove.operators import messages, recommend
from tonegrove.operators.libraries import filter_valid_actions
from tonegrove.plans import inputs
from tonegrove.runtime import materialize, create_small_dataframe, run_concurrently
from tonegrove.sources.topics import Topic
from tonegrove.sources.workspace import Workspace
from tonegrove.streaming.runner import Stream, deduplicate_stream, upsert

# Deduplication key: identifies a record across redeliveries.
RECORD_ID_COLUMNS = ["msg_partition", "msg_offset"]

# Sentinel cluster ID for plays of songs that are not in the catalog.
NO_CLUSTER = -1

DELIVERY_SCHEMA = (
    "micro_batch string, n_delivered bigint, n_failed bigint, error string"
)

# Avoid `date_trunc`: it converts through the session time zone and shifts hours in a DST gap.
HOUR_START_EXPR = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0)"


def _read_deduplicated_plays(
    stream: Stream, topic: Topic | None, remember: str | None
) -> DataFrame:
    return messages.decode_records(
        deduplicate_stream(stream.plays(topic), RECORD_ID_COLUMNS, remember)
    )


def _get_micro_batch_id(any_column: str) -> Column:
    """Return each row's micro-batch ID. The checkpoint keeps IDs increasing across restarts."""

    @arrow_udf("bigint")
    def batch_id(values: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(values),
        )

    return batch_id(any_column)


def publish_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: DataFrame | None = None,
    sink: Topic | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Publish deduplicated plays by signed-in listeners from `library_actions`, keyed by email.

    Messages go to `sink`, which defaults to the `activity_topic` directory. Each attempt is
    recorded in `deliveries`; a failed attempt stops the job and is retried on restart.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sink = sink or Topic(f"{workspace.out_dir}/activity_topic")
    publish = sink.publisher(spark)
    deliveries_table = workspace.table("deliveries")

    def publish_batch(records_df: DataFrame, tag: str) -> None:
        n_records = records_df.count()
        try:
            publish(records_df, tag)
        except Exception as error:
            deliveries_table.append(
                create_small_dataframe(
                    spark, [(tag, 0, n_records, str(error))], DELIVERY_SCHEMA
                )
            )
            raise
        deliveries_table.append(
            create_small_dataframe(spark, [(tag, n_records, 0, None)], DELIVERY_SCHEMA),
            tag,
        )

    stream = Stream(
        workspace, checkpoint or workspace.checkpoint("publish_activity"), every
    )
    plays_df = filter_valid_actions(source or stream.replay("library_actions"), "play")
    stream.run(
        deduplicate_stream(messages.encode_plays(plays_df), ["seq"], remember),
        publish_batch,
    )
    return sink.read(spark).select("seq", "msg_key", "msg_value")


def decode_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Decode the activity topic into `decoded_plays`; invalid records go to `rejected_messages`."""
    workspace = Workspace(spark, data_dir, out_dir)
    job_name = "decode_activity"
    plays_table = workspace.table("decoded_plays")
    rejects_table = workspace.table(f"rejected_messages/{job_name}")

    def write_batch(decoded_df: DataFrame, tag: str) -> None:
        run_concurrently(
            spark,
            lambda: plays_table.append(messages.filter_valid_plays(decoded_df), tag),
            lambda: rejects_table.append(
                messages.filter_invalid_records(decoded_df), tag
            ),
        )

    stream = Stream(workspace, checkpoint or workspace.checkpoint(job_name), every)
    stream.run(_read_deduplicated_plays(stream, topic, remember), write_batch)
    valid_df = plays_table.read().withColumn("status", lit("ok"))
    records_df = valid_df.unionByName(rejects_table.read(), allowMissingColumns=True)
    return records_df.select(*RECORD_ID_COLUMNS, "status", "email", "song", "sent_at")


def latest_play(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest song per email in streaming state and upsert changes into `latest_plays`."""
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.table("latest_plays")
    stream = Stream(workspace, checkpoint or workspace.checkpoint("latest_play"), every)
    plays_df = messages.filter_valid_plays(messages.decode_records(stream.plays(topic)))
    # Offset and partition alone determine the latest record; ties go to its first delivery. An
    # email has therefore changed only if that delivery is in the last micro-batch with that email.
    changes_df = (
        plays_df.withColumn("batch", _get_micro_batch_id("msg_partition"))
        .groupBy("email")
        .agg(
            expr(
                "max(struct(msg_offset, msg_partition, -batch AS earliness, song)) AS latest"
            ),
            expr("max(batch) AS last_batch"),
        )
        .filter("latest.earliness = -last_batch")
        .select("email", "latest.song", "latest.msg_partition", "latest.msg_offset")
    )
    stream.run(changes_df, lambda batch_df, tag: upsert(table, batch_df, tag), "update")
    return table.read()


def publish_play_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    sink: Topic | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    remember: str | None = None,
    n: int = TOP_K,
) -> DataFrame:
    """For each play of a catalog track, publish a message recommending tracks from its cluster.

    Messages go to `sink`, which defaults to the `recommendations_topic` directory. Invalid records
    go to `rejected_messages`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job_name = "publish_play_recommendations"
    sink = sink or Topic(f"{workspace.out_dir}/recommendations_topic")
    publish = sink.publisher(spark)
    rejects_table = workspace.table(f"rejected_messages/{job_name}")
    track_clusters_df = inputs.read_track_clusters(workspace)
    cluster_lists_df = materialize(recommend.cluster_lists(track_clusters_df, n))

    def publish_batch(decoded_df: DataFrame, tag: str) -> None:
        plays_df = recommend.parse_song_track_ids(
            messages.filter_valid_plays(decoded_df)
        )
        seeds_df = recommend.with_clusters(
            plays_df, track_clusters_df
        ).withColumnRenamed("track_id", "seed_id")
        recommendations_df = messages.encode_answers(
            seeds_df.join(broadcast(cluster_lists_df), "cluster_id")
        )
        run_concurrently(
            spark,
            lambda: publish(recommendations_df, tag),
            lambda: rejects_table.append(
                messages.filter_invalid_records(decoded_df), tag
            ),
        )

    stream = Stream(workspace, checkpoint or workspace.checkpoint(job_name), every)
    stream.run(_read_deduplicated_plays(stream, topic, remember), publish_batch)
    return messages.decode_answers(sink.read(spark))


def stream_play_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Count plays and distinct listeners per hour and audio cluster into `play_counts`.

    Late plays count toward their event-time hour. `hourly_audience` stores one row per listener
    already counted in each group, so an hour's listeners are never collected into a single set.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    counts_table = workspace.table("play_counts")
    audience_table = workspace.table("hourly_audience")
    track_clusters_df = inputs.read_track_clusters(workspace)
    group_keys = ["hour_start", "cluster_id"]

    def update_counts(plays_df: DataFrame, tag: str) -> None:
        clustered_df = recommend.with_clusters(
            plays_df, track_clusters_df, "left"
        ).fillna(NO_CLUSTER, "cluster_id")
        listener_plays_df = clustered_df.groupBy(*group_keys, "email").agg(
            count("*").alias("n_plays")
        )
        hours_df = plays_df.select("hour_start").distinct()
        # A literal lower bound lets Parquet skip all hours before the earliest in this micro-batch.
        hour_filter = col("hour_start") >= _get_earliest_hour(plays_df)
        audience_df = audience_table.read_matching(hours_df, before=tag).filter(
            hour_filter
        )
        flagged_df = listener_plays_df.join(
            audience_df.withColumn("known", lit(True)), [*group_keys, "email"], "left"
        )
        listener_plays_df = materialize(flagged_df)
        totals_df = (
            listener_plays_df.selectExpr(
                *group_keys, "n_plays", "IF(known, 0L, 1L) AS n_emails"
            )
            .unionByName(
                counts_table.read_matching(hours_df, before=tag).filter(hour_filter)
            )
            .groupBy(*group_keys)
            .agg(F.sum("n_plays").alias("n_plays"), F.sum("n_emails").alias("n_emails"))
        )
        run_concurrently(
            spark,
            lambda: upsert(counts_table, totals_df, tag),
            lambda: upsert(
                audience_table, listener_plays_df.filter("known IS NULL"), tag
            ),
        )

    stream = Stream(
        workspace, checkpoint or workspace.checkpoint("stream_play_counts"), every
    )
    plays_df = messages.filter_valid_plays(
        _read_deduplicated_plays(stream, topic, remember)
    ).select(
        expr(HOUR_START_EXPR).alias("hour_start"),
        "email",
        parse_song_id("song").alias("track_id"),
    )
    stream.run(plays_df, update_counts)
    return counts_table.read()


def _get_earliest_hour(plays_df: DataFrame) -> Column:
    earliest_hour = plays_df.selectExpr("string(min(hour_start))").first()[0]
    return lit(earliest_hour).cast("timestamp_ntz")
