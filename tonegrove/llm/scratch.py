"""Intermediate tables for a single operator run, stored in a directory shared by all executors."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tonegrove.runtime import generate_unique_path

_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, avoiding a sort, if every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hashes use more memory than their source text, so send Python workers small Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class ScratchSpace:
    """Context manager for a temporary directory of Parquet tables, deleted on exit.

    Writing a table truncates its lineage and protects it from executor loss. It also lets adaptive
    query execution split skewed partitions when joining it, which is not possible directly after
    an aggregation. Upstream shuffle files are cleaned up after each write, so an operator's peak
    disk usage is that of its largest step. Results needed after the `with` block must be
    materialized inside it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = generate_unique_path(spark)
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        self._earlier = {key: self.spark.conf.get(key) for key in _SPARK_CONF}
        self._configure(_SPARK_CONF)
        return self

    def __exit__(self, *_: object) -> None:
        self._configure(self._earlier)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        # Most columns are hashes, which do not benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _configure(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self.spark.conf.set(key, value)
