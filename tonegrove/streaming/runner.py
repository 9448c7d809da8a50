"""Run streaming queries with idempotent table writes, so replaying a micro-batch is a no-op."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tonegrove.runtime import materialize, create_small_dataframe
from tonegrove.sources.audio_tree import list_files
from tonegrove.sources.file_streams import (
    MIN_BATCHES,
    refuse_rewritten_files,
    stream_files,
)
from tonegrove.sources.schemas import LISTED_FILES, SCHEMAS
from tonegrove.sources.tables import Table, is_file, get_path_version
from tonegrove.sources.topics import Topic
from tonegrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

MAX_ROWS_PER_FILE = 100_000

# A table that a stream reads is compacted into one part after this many micro-batches.
MAX_PARTS = 48

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(
    stream_df: DataFrame, key_columns: list[str], retention: str | None
) -> DataFrame:
    """Deduplicate a stream on `key_columns` without dropping late rows.

    By default, keys stay in state indefinitely. A `retention` such as '7 days' bounds the state:
    duplicates are then detected for at least that long after the first delivery was processed.
    """
    if not retention:
        return stream_df.dropDuplicates(key_columns)
    watermarked_df = stream_df.withColumn(
        "_seen_at", current_timestamp()
    ).withWatermark("_seen_at", retention)
    return watermarked_df.dropDuplicatesWithinWatermark(key_columns).drop("_seen_at")


def upsert(table: Table, df: DataFrame, tag: str | None = None) -> None:
    """Upsert new and changed rows into a table that every micro-batch reads.

    The table is compacted periodically to keep those reads cheap.
    """
    table.compact(MAX_PARTS)
    table.append(df, tag)


def get_or_create_lookup_table(
    workspace: Workspace, name: str, load_initial_data: Callable[[], DataFrame]
) -> Table:
    """Open an output table for key lookups, populating it from `load_initial_data` if it is new."""
    table = workspace.table(name)
    if table.exists():
        table.compact(MAX_PARTS)
    else:
        table.replace_sorted(load_initial_data())
    return table


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Start queries with the RocksDB state store unless the session already configures a provider.

    Late rows are never dropped, so state grows with the stream and cannot be kept on the heap.
    """
    provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    missing_keys = (
        []
        if provider
        else [key for key in _ROCKSDB_STATE_CONF if not spark.conf.get(key, None)]
    )
    for key in missing_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


class Stream:
    """A job's streaming query, with its source, checkpoint location and trigger interval.

    Without `every`, it processes the available data and terminates. With it, it runs until stopped.
    """

    def __init__(
        self, workspace: Workspace, checkpoint: str, every: str | None
    ) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.checkpoint, self.every = checkpoint, every
        self._look_again: Callable[[], None] = lambda: None

    def replay(self, name: str, redact: Transform | None = None) -> DataFrame:
        """Read an input table as a stream, resolving it the same way as `Workspace.read`.

        Tables and directories are streamed in place, including later appends. A single file cannot
        grow, so it cannot be watched. It is replayed from a staging copy split into smaller files,
        and replayed again whenever it has been rewritten. `redact` keeps secrets out of that copy.
        """
        input_table = self.workspace.stored_input(name)
        path = self.workspace.imported(name)
        if input_table.exists():
            path = input_table.growing_pattern()
        elif not is_file(self.spark, path):
            self._guard(path)
        elif self.every:
            raise ValueError(
                f"{path} is a single file; only a folder or a topic can be watched."
            )
        else:
            df = self.workspace.read(name)
            path = self._land(
                redact(df) if redact else df, get_path_version(self.spark, path)
            )
        return stream_files(self.spark, path, SCHEMAS[name], bool(self.every))

    def plays(self, topic: Topic | None) -> DataFrame:
        """Stream `topic` from its earliest offset, or replay `play_messages` if none is given."""
        if not topic:
            return self.replay("play_messages")
        if topic.is_folder:
            self._guard(topic.name)
        return topic.read_stream(self.spark, bool(self.every))

    def new_files(self, root: str) -> DataFrame:
        """Stream the metadata of new and modified files under `root`.

        Spark's file source skips empty files and names starting with '.' or '_', so the directory
        tree is listed as in a batch job and the new listing entries are streamed instead.
        """
        staging_path = f"{self.checkpoint}/landing"

        def refresh_listing() -> None:
            listing_table = Table(self.spark, staging_path, LISTED_FILES)
            files_df = list_files(self.spark, root)
            new_files_df = materialize(
                files_df.join(listing_table.read(), files_df.columns, "left_anti")
            )
            if not (listing_table.exists() and new_files_df.isEmpty()):
                self._land(
                    new_files_df.repartition(
                        new_files_df.count() // MAX_ROWS_PER_FILE + 1, "path"
                    )
                )

        self._watch(refresh_listing)
        read_options = {"maxFilesPerTrigger": "1"}
        pattern = Table(self.spark, staging_path).growing_pattern()
        return stream_files(
            self.spark, pattern, LISTED_FILES, True, options=read_options
        )

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        prepare: Transform | None = None,
        until: Callable[[], bool] = lambda: False,
    ) -> None:
        """Call `handler(batch_df, tag)` for each micro-batch, propagating source and sink errors.

        Each micro-batch is transformed by `prepare` and materialized, so it is computed once even
        if it feeds several tables. `tag` is stable across replays, which makes writes idempotent.
        A long-running stream also stops once `until` returns True.
        """
        spark = self.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_df = materialize(prepare(batch_df) if prepare else batch_df)
            # AQE is disabled in the streaming session. The union rebinds the batch to our session.
            handler(
                create_small_dataframe(spark, [], batch_df.schema).union(batch_df),
                f"{query_id}-{batch_id}",
            )
            log.info("%s: stored micro-batch %d", self.checkpoint, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(spark):
            query = writer.start(checkpointLocation=self.checkpoint)
        try:
            while self.every and not query.awaitTermination(self._seconds()):
                if until():
                    return
                self._look_again()
            query.awaitTermination()
        except StreamingQueryException:
            log.exception(
                "%s: the stream has stopped and will resume from here", self.checkpoint
            )
            raise
        finally:
            query.stop()

    def _seconds(self) -> int:
        trigger = self.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            self.every
        )
        return max(trigger.intervalMs() // 1000, 1)

    def _watch(self, poll: Callable[[], None]) -> None:
        """Poll the input now, then once per trigger interval while the stream runs."""
        self._look_again = poll
        poll()

    def _guard(self, directory: str) -> None:
        self._watch(
            lambda: refuse_rewritten_files(
                self.spark, directory, f"{self.checkpoint}/seen"
            )
        )

    def _land(self, df: DataFrame, tag: str | None = None) -> str:
        """Append `df` as multiple files to the checkpoint's staging table and return its glob."""
        rows_per_file = min(math.ceil(df.count() / MIN_BATCHES), MAX_ROWS_PER_FILE)
        write_options = {"maxRecordsPerFile": str(rows_per_file)}
        staging_table = Table(
            self.spark, f"{self.checkpoint}/landing", options=write_options
        )
        staging_table.append(df, tag)
        return staging_table.growing_pattern()
