"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Audio rows can be megabytes each, so the default read batch of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training and micro-batches reuse plans that exceed the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Local tasks are short, so zeroing a 64 MB memory page for each sort would dominate their runtime.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tonegrove")
    builder = builder.config(map={**SETTINGS, **local_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()
