"""Load a directory tree as a DataFrame, listing and reading files on the executors.

Spark's `binaryFile` source skips empty files and names that start with '.' or '_', and fails on
any unreadable file. A corpus report must include all of those, so tasks use PyArrow's file
systems (local or mounted paths, s3://, gs://, hdfs://) instead.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tonegrove.runtime import materialize, create_small_dataframe

ENTRY_SCHEMA = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)

# Target bytes read per task, and Arrow batch sizes for file contents and directory entries.
BYTES_PER_TASK = 512 << 20
FILES_PER_BATCH = 16
ENTRIES_PER_BATCH = 10_000


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = root.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, '/:@')}"
    )


def _to_absolute_path(root: str) -> str:
    return str(root) if ":/" in str(root) else os.path.abspath(root)


def _iter_entries(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Local or mounted paths are listed lazily, others all at once."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(fs.FileSelector(folder))


def _list_children(folders: DataFrame, root: str) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = _resolve_file_system(root)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            listing = _iter_entries(file_system, posixpath.join(base, folder))
            for entries in batched(listing, ENTRIES_PER_BATCH):
                columns = {
                    "path": [
                        posixpath.join(folder, entry.base_name) for entry in entries
                    ],
                    "modified_at": pa.array(
                        [entry.mtime for entry in entries], pa.timestamp("us")
                    ),
                    "size_bytes": [entry.size or 0 for entry in entries],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                }
                yield pa.record_batch(columns)

    return folders.select("path").mapInArrow(list_folders, ENTRY_SCHEMA)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the immediate children of `folder` without opening any files."""
    return _list_children(
        create_small_dataframe(spark, [("",)], "path string"), _to_absolute_path(folder)
    )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files and folders under `root` by relative path, each level in parallel."""
    entries = level = materialize(list_folder(spark, root))
    while not (folders := level.filter("is_folder")).isEmpty():
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")
        level = materialize(_list_children(folders, _to_absolute_path(root)))
        entries = entries.union(level)
    return entries


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under `root`, using the `audio_files` schema without `content`."""
    return list_tree(spark, root).filter("NOT is_folder").drop("is_folder")


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a `content` column to a file listing, with null for unreadable files.

    Only paths are shuffled. Content is a computed column, so a file is opened only if its row
    passes the query's filters and the query uses its content.
    """
    root = _to_absolute_path(root)

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base = _resolve_file_system(root)
        for paths in batches:
            for chunk in batched(paths.to_pylist(), FILES_PER_BATCH):
                contents = [
                    _read_file(file_system, posixpath.join(base, path))
                    for path in chunk
                ]
                yield pa.array(contents, pa.binary())

    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    return files.repartition(n_tasks, "path").withColumn(
        "content", read_content("path")
    )


def _read_file(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None
