"""Bounded stratified sampling of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, pmod, xxhash64


def sample_per_label(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct `example` values per `label`, with their hash bucket (`slot`).

    Each bucket keeps the example with the minimum hash. The sample is therefore independent of row
    order, partitioning and duplicates, and each task shuffles at most one row per label and bucket.
    """
    hashed = labelled.select("label", "example", xxhash64("example").alias("hash"))
    slot = pmod("hash", lit(limit)).alias("slot")
    return hashed.groupBy("label", slot).agg(min_by("example", "hash").alias("example"))
