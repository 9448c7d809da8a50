"""Helpers for adding results to input DataFrames with arbitrary ids and extra columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    min_by,
    shiftrightunsigned,
    to_json,
    translate,
    xxhash64,
)

from tonegrove.runtime import materialize
from tonegrove.skew import join_materialized

ROW_KEY = ["row_id", "row_hash"]

_NULL_ID_SENTINEL = (1 << 63) - 1


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    struct_column = temp_column_name()
    return flatten_struct(df.withColumn(struct_column, struct), struct_column)


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = df.schema[struct_column].dataType.names
    return df.withColumns({field: col(struct_column)[field] for field in fields}).drop(
        struct_column
    )


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Return a composite key that sorts by id and distinguishes rows sharing an id by content hash.

    Null ids sort last. Rows with the same id and content have the same key.
    """
    content_hash = xxhash64(*content_columns, *map(isnull, content_columns))
    surrogate_id = _NULL_ID_SENTINEL - shiftrightunsigned(content_hash, 16)
    row_id = coalesce(col(id_column).cast("bigint"), surrogate_id)
    return [row_id.alias("row_id"), content_hash.alias("row_hash")]


def join_results(
    df: DataFrame, key: list[Column], results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `results` to `df` on `key` as a struct column; return the DataFrame and column name.

    If `results` is small enough to broadcast, `df` and its texts are not shuffled. Otherwise they
    are shuffled once, with hot keys salted.
    """
    key_columns = [temp_column_name() for _ in key]
    result_column = temp_column_name()
    fields = [column for column in results.columns if column not in ROW_KEY]
    lookup = materialize(
        results.select(*ROW_KEY, F.struct(*fields)).toDF(*key_columns, result_column)
    )
    keyed = df.withColumns(dict(zip(key_columns, key)))
    return (
        join_materialized(keyed, lookup, key_columns, how).drop(*key_columns),
        result_column,
    )


def deduplicate_flagged_rows(
    df: DataFrame, key: list[Column], is_repeated: Column
) -> DataFrame:
    """Deduplicate the rows flagged by `is_repeated` on `key`, shuffling only those rows.

    If duplicates differ in non-key columns, keep the row whose JSON representation sorts first.
    """
    row_struct = F.struct("*")
    flagged = df.filter(is_repeated).select(*key, row_struct.alias("row"))
    flagged = flagged.groupBy(*ROW_KEY).agg(min_by("row", to_json("row")).alias("row"))
    return df.filter(~is_repeated).union(flagged.select("row.*"))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
