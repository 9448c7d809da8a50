"""Standardization and PCA, fitted on a whole table or per batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    when,
)

from tonegrove.defaults import BATCH_SIZE, CATALOG_FEATURE_DIM
from tonegrove.functions.vectors import literal_vector, z_scored
from tonegrove.kernels.arrays import to_matrix, to_vectors
from tonegrove.kernels.moments import (
    block_moments,
    merge_moments,
    project_block,
    solve_projection,
)
from tonegrove.models import Projection
from tonegrove.operators.blocks import summarize
from tonegrove.operators.shapes import explode_vector
from tonegrove.skew import number_rows


def fit_projection(
    df: DataFrame, vector_col: str = "features", n_components: int = CATALOG_FEATURE_DIM
) -> Projection:
    """Fit means, standard deviations and up to `n_components` components in one shuffle-free pass."""
    moments = summarize(df, vector_col, block_moments, merge_moments)
    if moments is None:
        return Projection(np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0))
    return solve_projection(moments, n_components)


def standardize(
    df: DataFrame, projection: Projection, vector_col: str = "features"
) -> DataFrame:
    """Replace `vector_col` with its z-scores `z`. Constant dimensions map to 0."""
    return df.withColumn("z", z_scored(vector_col, projection)).drop(vector_col)


def project(
    df: DataFrame, projection: Projection, vector_col: str = "features"
) -> DataFrame:
    """Replace `vector_col` with its component scores `audio_features`.

    Returns no rows if the projection has no components.
    """

    @arrow_udf("array<double>")
    def component_scores(vectors: pa.Array) -> pa.Array:
        return to_vectors(project_block(to_matrix(vectors), projection))

    df = df if len(projection.components) else df.limit(0)
    other_cols = df.drop(vector_col).columns
    return df.select(*other_cols, component_scores(vector_col).alias("audio_features"))


def with_batches(
    df: DataFrame, order_col: str, batch_size: int = BATCH_SIZE, first_batch_id: int = 0
) -> DataFrame:
    """Assign a `batch_id` to every `batch_size` consecutive rows, sorted by the unique `order_col`."""
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one row, not {batch_size}.")
    numbered = number_rows(df, [], [order_col], "_pos")
    return numbered.withColumn(
        "batch_id", expr(f"_pos DIV {batch_size} + {first_batch_id}")
    ).drop("_pos")


def project_each_batch(
    batches: DataFrame,
    vector_col: str = "features",
    n_components: int = CATALOG_FEATURE_DIM,
) -> DataFrame:
    """Replace `vector_col` with `audio_features`, fitting a separate projection per `batch_id`."""

    def reduce_batch(batch: pa.Table) -> pa.Table:
        vectors = to_matrix(batch[vector_col])
        # Sort the rows so that the fit is exactly reproducible.
        moments = block_moments(vectors[np.lexsort(vectors.T)])
        scores = project_block(vectors, solve_projection(moments, n_components))
        return batch.drop_columns(vector_col).append_column(
            "audio_features", to_vectors(scores)
        )

    placeholder = lit(None).cast("array<double>")
    schema = batches.drop(vector_col).withColumn("audio_features", placeholder).schema
    return batches.groupBy("batch_id").applyInArrow(reduce_batch, schema)


def compute_batch_drift(batches: DataFrame, global_projection: Projection) -> DataFrame:
    """Compute the mean and standard deviation of the global z-scores per batch and dimension."""
    has_variance = get(literal_vector(global_projection.deviations), "dim") > 0
    z_scores = explode_vector(standardize(batches, global_projection), "z", "z")
    return z_scores.groupBy("batch_id", "dim").agg(
        count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        when(has_variance, avg("z")).alias("mean_shift"),
        when(has_variance, stddev_pop("z")).alias("spread_ratio"),
    )
