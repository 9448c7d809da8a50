"""Small DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, posexplode, xxhash64


def explode_vector(df: DataFrame, vector_col: str, value_col: str) -> DataFrame:
    """Explode `vector_col` into one row per element, as a zero-based index `dim` and `value_col`."""
    return df.select(
        *df.drop(vector_col).columns, posexplode(vector_col).alias("dim", value_col)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst inlines a projected expression into every filter that it pushes down, which would run
    a regular expression several times. It does not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent digest of the rows, usable as a write tag."""
    digest = F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    n_rows, hash_sum = df.agg(count("*"), digest).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
