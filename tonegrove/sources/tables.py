"""Versioned output tables with atomic, idempotent writes.

A table is a directory with one subdirectory, a part, per write: `00000003.full.<tag>` supersedes
all earlier parts and `00000004.add.<tag>` appends to them. A part is committed once Spark writes
its `_SUCCESS` marker. Nothing is overwritten, renamed or deleted, so readers see a consistent
snapshot during a write and after a failed one, even on object stores. A `sorted` part is a full
snapshot sorted by the table's key, so key lookups can skip pages using Parquet's page index.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import StructType

from tonegrove.runtime import materialize, create_small_dataframe
from tonegrove.skew import first_per_group, join_materialized, join_salted

FILE_FORMATS = ("parquet", "orc", "avro", "json")

# Lookups of up to this many keys are pushed down to the scan. Larger ones join against a full scan.
MAX_PUSHDOWN_KEYS = 500
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Above MAX_BROADCAST_KEYS, broadcast only if the table has ROWS_PER_BROADCAST_KEY rows per key.
MAX_BROADCAST_KEYS = 10_000
ROWS_PER_BROADCAST_KEY = 50

_PART_NAME_PATTERN = re.compile(r"(\d+)\.(full|sorted|add)\.([\w-]+)")


class _Part(NamedTuple):
    number: int
    kind: str
    tag: str

    def __str__(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.tag}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_path_version(spark: SparkSession, path: str) -> str:
    """Return a digest of the path, its modification time and total size, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return compute_digest(
        status.getPath().toString(), status.getModificationTime(), summary.getLength()
    )


def compute_digest(*values: object) -> str:
    """Return a short hash of the values that is safe to use in a tag."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _build_in_predicate(column: str, data_type: str, values: Sequence[str]) -> Column:
    """Build an OR tree of short IN lists, as Parquet's page index uses only a long list's range."""

    def build_sql(chunk: Sequence[str]) -> str:
        if len(chunk) > 8:
            return f"({build_sql(chunk[: len(chunk) // 2])} OR {build_sql(chunk[len(chunk) // 2 :])})"
        literals = (
            f"CAST(string(X'{value.encode().hex()}') AS {data_type})" for value in chunk
        )
        return f"`{column}` IN ({', '.join(literals)})" if chunk else "false"

    return expr(build_sql(values))


def _list_started_parts(spark: SparkSession, path: str) -> list[_Part]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    matches = [
        _PART_NAME_PATTERN.fullmatch(entry.getPath().getName()) for entry in entries
    ]
    return sorted(
        _Part(int(match[1]), match[2], match[3]) for match in matches if match
    )


class Table:
    """A snapshot of a table taken when it is opened, plus any writes made through this instance.

    A write with a `tag`, such as a micro-batch ID, is idempotent: repeating the tag is a no-op.
    With a `key`, appends are upserts on that key. With `partition_by`, each part is partitioned
    by that column. Only one job may write to a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition_by = partition_by
        self._declared = StructType.fromDDL(schema) if schema else None
        self._schema = self._declared
        self._format = file_format
        self._options = dict(options or {})
        started_parts = _list_started_parts(spark, path)
        self._last_number = started_parts[-1].number if started_parts else 0
        self._parts = [
            part
            for part in started_parts
            if path_exists(spark, f"{path}/{part}/_SUCCESS")
        ]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts)

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [part.tag for part in self._parts]

    def is_at(self, tag: str) -> bool:
        """Return whether the latest committed write has `tag`."""
        return self.tags()[-1:] == [tag]

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return the table read back from storage."""
        if not (tag and self.is_at(tag)):
            self._write(df, "full", tag)
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df` without rewriting existing data."""
        if tag not in self.tags():
            self._write(df, "add", tag)

    def compact(self, max_parts: int = 1) -> None:
        """Compact to one part if there are over `max_parts`, or a keyed snapshot is unsorted."""
        active_parts = self._live()
        kind = "sorted" if self.key else "full"
        if len(active_parts) > max_parts or (
            self.key and active_parts and active_parts[0].kind == "full"
        ):
            self._write(self.read(), kind, self._parts[-1].tag)

    def replace_sorted(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, sorted by key for fast lookups."""
        self._write(df, "sorted", None)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the write tagged `before`."""
        parts = self._live(before)
        if not self.key or len(parts) < 2:
            return self._scan(parts)
        updates_df = self._newest(self._scan(parts[1:], with_file=True))
        return updates_df.unionByName(
            self._scan(parts[:1]).join(updates_df, self.key, "left_anti")
        )

    def read_matching(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Semi-join the table with the distinct rows in `keys_df`, on all columns of `keys_df`.

        For a keyed table, these must be key columns. Small key sets are pushed down, so only the
        pages containing them are read. Larger sets need a full scan: keys that are few relative to
        the table are broadcast, and only matches are shuffled. Otherwise both sides are shuffled,
        at a cost proportional to the number of keys.
        """
        parts, keys_df = self._live(before), materialize(keys_df)
        needs_dedup = bool(self.key) and len(parts) > 1
        df = self._scan(parts, needs_dedup)
        string_keys_df = keys_df.select(
            *(col(name).cast("string") for name in keys_df.columns)
        )
        keys = string_keys_df.coalesce(1).limit(MAX_PUSHDOWN_KEYS + 1).collect()
        if len(keys) <= MAX_PUSHDOWN_KEYS:
            for name, data_type in keys_df.dtypes:
                df = df.filter(
                    _build_in_predicate(
                        name, data_type, list({key[name] for key in keys} - {None})
                    )
                )
            matched_df = df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        elif (
            n_keys := keys_df.count()
        ) <= MAX_BROADCAST_KEYS or n_keys * ROWS_PER_BROADCAST_KEY <= df.count():
            matched_df = join_materialized(df, keys_df, keys_df.columns, "left_semi")
        else:
            matched_df = join_salted(
                df, keys_df.hint("merge"), keys_df.columns, "left_semi"
            )
        return self._newest(matched_df) if needs_dedup else matched_df

    def read_part(self, tag: str) -> DataFrame:
        """Read the part written with `tag`, even if it has since been superseded."""
        return self._scan([self._parts[self.tags().index(tag)]])

    def folders(self) -> list[str]:
        """Return the paths of the active parts. All other subdirectories are safe to expire."""
        return [f"{self.path}/{part}" for part in self._live()]

    def base_tag(self) -> str:
        """Return the tag of the current snapshot's base part. Appends do not change it."""
        return self._live()[0].tag

    def growing_pattern(self) -> str:
        """Return a glob matching the active parts and all future parts."""
        last_number = f"{self._last_number:08d}"
        future_globs = [
            f"{last_number[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(last_number)
            if digit < "9"
        ]
        return f"{self.path}/{{{','.join([*map(str, self._live()), *future_globs])}}}"

    def _live(self, before: str | None = None) -> list[_Part]:
        parts = (
            self._parts[: self.tags().index(before)]
            if before in self.tags()
            else self._parts
        )
        snapshot_indices = [
            index for index, part in enumerate(parts) if part.kind != "add"
        ]
        return parts[max(snapshot_indices, default=0) :]

    def _scan(self, parts: list[_Part], with_file: bool = False) -> DataFrame:
        if not parts and self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        if not parts:
            return create_small_dataframe(self.spark, [], self._schema)

        def load(paths: str | list[str]) -> DataFrame:
            df = self.spark.read.load(
                paths, self._format, self._schema, **self._options
            )
            return (
                df.withColumn("_file", col("_metadata.file_path")) if with_file else df
            )

        paths = [f"{self.path}/{part}" for part in parts]
        if not self._partition_by:
            return load(paths)
        # Partition discovery handles one root path at a time and puts the partition column last.
        df = reduce(lambda left, right: left.union(right), map(load, paths))
        return df.select(*self._schema.names) if self._schema else df

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.key, [desc("_file")]).drop("_file")

    def _write(self, df: DataFrame, kind: str, tag: str | None) -> None:
        self._last_number += 1
        part = _Part(self._last_number, kind, tag or uuid.uuid4().hex)
        if not _PART_NAME_PATTERN.fullmatch(str(part)):
            raise ValueError(
                f"A tag has only letters, digits, '_' and '-', unlike {tag!r}."
            )
        df = df.to(self._declared) if self._declared else df
        df = df.repartitionByRange(*self.key) if kind == "sorted" else df
        df = df.sortWithinPartitions(*self.key) if self.key and kind != "full" else df
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(
            **(_SMALL_PAGE_OPTIONS if kind == "sorted" else {}), **self._options
        )
        writer.save(f"{self.path}/{part}", self._format, partitionBy=self._partition_by)
        self._schema = df.schema
        self._parts.append(part)
