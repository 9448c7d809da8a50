"""Serialize fitted models to single-row DataFrames and load them back."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from tonegrove.models import ClusterModel, Projection, MinMaxScalerParams
from tonegrove.runtime import create_small_dataframe
from tonegrove.sources.schemas import SCHEMAS


def _get_single_row(df: DataFrame) -> Row:
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError("A model table must hold exactly one row.")
    return rows[0]


def cluster_model_to_df(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Serialize the model's name, scaler ranges and cluster centers to a single row."""
    row = (
        model.name,
        model.scaler.lo.tolist(),
        model.scaler.hi.tolist(),
        model.centers.tolist(),
    )
    return create_small_dataframe(spark, [row], SCHEMAS["saved_model"])


def load_cluster_model(df: DataFrame) -> ClusterModel:
    """Load a model serialized by `cluster_model_to_df`."""
    row = _get_single_row(df)
    scaler = MinMaxScalerParams(np.array(row.lo), np.array(row.hi))
    return ClusterModel(scaler, np.array(row.centers), row.model_name)


def projection_to_df(spark: SparkSession, projection: Projection) -> DataFrame:
    """Serialize the projection's means, deviations, components and variances to a single row."""
    params = (
        projection.means,
        projection.deviations,
        projection.components,
        projection.variances,
    )
    return create_small_dataframe(
        spark, [[param.tolist() for param in params]], SCHEMAS["projection"]
    )


def load_projection(df: DataFrame) -> Projection:
    """Load a projection serialized by `projection_to_df`."""
    params = _get_single_row(df).asDict()
    return Projection(**{name: np.array(values) for name, values in params.items()})
