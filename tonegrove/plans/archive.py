"""Standardization and PCA jobs for `raw_features`, an archive of extracted 15-dimensional vectors.

Rows without exactly 15 finite values are dropped. Repeated extractions of a track are not
deduplicated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from tonegrove.defaults import BATCH_SIZE, CATALOG_FEATURE_DIM, RAW_FEATURE_DIM
from tonegrove.functions.vectors import is_valid_vector
from tonegrove.operators import reduction
from tonegrove.operators.shapes import explode_vector
from tonegrove.runtime import create_small_dataframe, run_concurrently
from tonegrove.sources.workspace import Workspace


def read_valid_archive(workspace: Workspace) -> DataFrame:
    """Read the archive rows that have a complete, finite feature vector."""
    return workspace.read("raw_features").filter(
        is_valid_vector("features", RAW_FEATURE_DIM)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score every dimension over the whole archive, using the population standard deviation."""
    features = read_valid_archive(Workspace(spark, data_dir))
    standardized = reduction.standardize(features, reduction.fit_projection(features))
    return explode_vector(standardized, "z", "z").select(
        "row_id", "dim", "track_id", "z"
    )


def pca_reduce(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_components: int = CATALOG_FEATURE_DIM,
) -> DataFrame:
    """Reduce the standardized vectors to principal component scores. Writes `reduced_features`."""
    workspace = Workspace(spark, data_dir, out_dir)
    features = read_valid_archive(workspace)
    projection = reduction.fit_projection(features, n_components=n_components)
    reduced = workspace.save(
        "reduced_features", reduction.project(features, projection)
    )
    scores = explode_vector(reduced, "audio_features", "score")
    return scores.select("row_id", "dim", "track_id", "score")


def pca_components(
    spark: SparkSession, data_dir: str, *, n_components: int = CATALOG_FEATURE_DIM
) -> DataFrame:
    """Return each component's loadings and explained variance, to help choose `n_components`."""
    features = read_valid_archive(Workspace(spark, data_dir))
    projection = reduction.fit_projection(features, n_components=n_components)
    cumulative_variance = projection.variances.cumsum()
    loadings = [
        (
            component,
            dim,
            loading,
            projection.variances[component],
            cumulative_variance[component],
        )
        for (component, dim), loading in np.ndenumerate(projection.components)
    ]
    schema = "component int, dim int, loading double, variance double, kept double"
    share = try_divide("kept", lit(projection.total_variance))
    return (
        create_small_dataframe(spark, loadings, schema)
        .withColumn("cumulative_share", share)
        .drop("kept")
    )


def assign_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the valid rows into consecutive batches in extraction order."""
    valid_rows = read_valid_archive(Workspace(spark, data_dir)).select(
        "row_id", "track_id"
    )
    return reduction.with_batches(valid_rows, "row_id", batch_size)


def reduce_per_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    n_components: int = CATALOG_FEATURE_DIM,
) -> DataFrame:
    """Standardize and reduce each batch independently. A small last batch gets fewer components."""
    features = read_valid_archive(Workspace(spark, data_dir))
    batches = reduction.with_batches(features, "row_id", batch_size)
    reduced = reduction.project_each_batch(batches, n_components=n_components)
    scores = explode_vector(reduced, "audio_features", "score")
    return scores.select("row_id", "dim", "track_id", "batch_id", "score")


def batch_fit_drift(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Measure each batch scaler's drift from the global one, which makes batches incomparable."""
    features = read_valid_archive(Workspace(spark, data_dir)).drop("track_id")
    batches, global_projection = run_concurrently(
        spark,
        lambda: reduction.with_batches(features, "row_id", batch_size),
        lambda: reduction.fit_projection(features),
    )
    return reduction.compute_batch_drift(batches, global_projection)
