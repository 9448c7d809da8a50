"""Element-wise arithmetic on `array<double>` columns, which are given by name.

The expressions are spelled out per dimension. Lambdas over arrays would be shorter, but they
take the whole projection out of generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tonegrove.models import Projection, MinMaxScalerParams


def _double_literal_sql(value: float) -> str:
    return f"double('{float(value)!r}')"


def _double_array_expr(elements: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(elements)}) AS ARRAY<DOUBLE>)")


def literal_vector(values: Iterable[float]) -> Column:
    """Build an `array<double>` literal at full precision."""
    return _double_array_expr(map(_double_literal_sql, values))


def all_finite(vector: str) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite values. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null on no match if the array has a null.
    below_infinity = f"array_max(`{vector}`) < double('inf')"
    no_null_or_neg_inf = f"NOT array_contains(`{vector}`, double('-inf'))"
    return expr(f"coalesce({below_infinity} AND {no_null_or_neg_inf}, false)")


def is_valid_vector(vector: str, n_dims: int) -> Column:
    """Check that a vector has exactly `n_dims` values, all finite. Never returns null."""
    return expr(f"array_size(`{vector}`) <=> {n_dims}") & all_finite(vector)


def min_max_scale(vector: str, scaler: MinMaxScalerParams) -> Column:
    """Scale each dimension as (x - lo) / (hi - lo), unclipped; constant dimensions map to 0.5."""
    return _double_array_expr(
        (
            f"(`{vector}`[{dim}] - {_double_literal_sql(lo)}) / {_double_literal_sql(hi - lo)}"
            if hi > lo
            else "0.5D"
        )
        for dim, (lo, hi) in enumerate(zip(scaler.lo, scaler.hi))
    )


def out_of_range(vector: str, scaler: MinMaxScalerParams) -> Column:
    """Check whether any value is strictly outside the scaler's fitted range."""
    conditions = [
        f"`{vector}`[{dim}] < {_double_literal_sql(lo)} OR `{vector}`[{dim}] > {_double_literal_sql(hi)}"
        for dim, (lo, hi) in enumerate(zip(scaler.lo, scaler.hi))
    ]
    return expr(" OR ".join(conditions) or "false")


def z_scored(vector: str, projection: Projection) -> Column:
    """Standardize each dimension as (x - mean) / stddev."""
    return _double_array_expr(
        f"(`{vector}`[{dim}] - {_double_literal_sql(mean)}) / {_double_literal_sql(divisor)}"
        for dim, (mean, divisor) in enumerate(
            zip(projection.means, projection.divisors)
        )
    )


def round_to_float32(vector: str, n_dims: int) -> Column:
    """Round each finite value to the nearest finite float32 and cast it back to double."""
    float32_max = _double_literal_sql(np.finfo(np.float32).max)
    return _double_array_expr(
        f"float(least(greatest(`{vector}`[{dim}], -{float32_max}), {float32_max}))"
        for dim in range(n_dims)
    )


def mean_vector(vector: str, n_dims: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return _double_array_expr(f"avg(`{vector}`[{dim}])" for dim in range(n_dims))


def to_ml_vector(vector: str) -> Column:
    """Convert an array column to an MLlib dense vector."""
    return array_to_vector(col(vector))
