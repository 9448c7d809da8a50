"""Join and ranking helpers that handle data skew.

A shared account, a popular track or a group of duplicates can each make up a third of a table.
Plain aggregations tolerate this because Spark partially aggregates before the shuffle. Joins and
windows do not, so every join or window on a potentially hot key goes through this module.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tonegrove.runtime import materialize, shuffle_partitions, create_small_dataframe

# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = 64 << 20

# A key is salted if it has at least half the rows of an average task. This is the minimum support
# passed to `freqItems`; adaptive query execution handles any skew below it.
MIN_HOT_KEY_SHARE = 1e-4
MAX_SALTS = 1024

# The largest window group limit that Spark applies before the shuffle.
MAP_SIDE_LIMIT = 1000

# Up to this table row count, no group is large enough to be worth splitting into slices.
FEW_ROWS = 50_000

# Range slicing in `number_rows`: target rows per slice, maximum slices, and samples per bound.
SLICE_ROWS = 2_000_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 24


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _is_auto_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(df.sparkSession)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _estimate_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of `expr` in bytes."""
    if isinstance(kind, NumericType):
        return "8"
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_size_sql(
                f"{expr}.{_quote_identifier(field.name)}", field.dataType
            )
            for field in kind
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(kind, ArrayType):
        element_size = _estimate_size_sql("element", kind.elementType)
        if "element" not in element_size:
            return f"24 + coalesce(bigint(array_size({expr})), 0) * ({element_size})"
        return f"24 + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
    string_expr = (
        expr
        if isinstance(kind, (StringType, BinaryType))
        else f"CAST({expr} AS STRING)"
    )
    return f"16 + coalesce(octet_length({string_expr}), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check if it is small enough to broadcast. False if auto-broadcast is off."""
    if _broadcast_threshold(df.sparkSession) < 0:
        return False
    field_sizes = (
        _estimate_size_sql(_quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    row_bytes = " + ".join(["8L", *field_sizes])
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose join keys may be skewed, to a `lookup` that has few rows per key.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise hot keys are salted and
    only their lookup rows are replicated. `how` is inner, left, left_semi or left_anti.
    Detecting hot keys requires a scan of `facts`; if that is expensive to compute, pass a
    cheaper upstream DataFrame as `source`.
    """
    if _is_auto_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    return join_materialized(facts, materialize(lookup), keys, how, source)


def join_materialized(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_lookup`, for a lookup that is already materialized and cheap to measure."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, how, source)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join with hot keys salted. Omits the broadcast hint, which would collect the whole lookup."""
    n_tasks = shuffle_partitions(facts.sparkSession)
    n_salts = min(n_tasks, MAX_SALTS)
    min_support = max(0.5 / n_tasks, MIN_HOT_KEY_SHARE)
    # Cast both sides to the facts' key types: equal numbers of different widths hash differently.
    cast_keys = [
        f"CAST(`{key}` AS {facts.schema[key].dataType.simpleString()})" for key in keys
    ]
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    hashes = (source or facts).selectExpr(f"{key_hash} AS key")
    is_hot = _is_in(key_hash, hashes.freqItems(["key"], min_support).first()[0])
    # The partition id spreads exact duplicates across salts and is stable across task retries.
    row_hash = F.hash(*_hashable_columns(facts), spark_partition_id())
    fact_salt = when(is_hot, pmod(row_hash, lit(n_salts))).otherwise(0)
    lookup_salt = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return (
        facts.withColumn("_salt", fact_salt)
        .join(lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _hashable_columns(df: DataFrame) -> list[str]:
    columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return list(map(_quote_identifier, columns))


def _is_in(expr: str, values: Collection[int]) -> Column:
    literals = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{expr} IN ({literals})") if values else lit(False)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group by ascending `order_by`, with a 1-based rank.

    For `n` up to `MAP_SIDE_LIMIT`, each map task emits at most `n` rows per group of any size.
    """
    if n > MAP_SIDE_LIMIT:
        top_rows = number_rows(df, keys, order_by, name).filter(col(name) < n)
        return top_rows.withColumn(name, (col(name) + 1).cast("int"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group; `order_by` may be descending."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    name: str = "pos",
) -> DataFrame:
    """Add a 0-based row number per group by ascending `order_by`; empty `keys` means one group.

    To avoid sending a large group to a single task, sampled range bounds split it into slices.
    Each slice is numbered independently, then offset by the row count of the preceding slices.
    Keys must not be null, and `order_by` must be unique within a group.
    """
    df = materialize(df)
    n_rows = df.count()
    if n_rows == 0:
        return df.withColumn(name, lit(0).cast("bigint"))
    if keys and n_rows <= FEW_ROWS:
        row_index = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
        return df.withColumn(name, row_index.cast("bigint"))

    order_cols = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    sort_key = struct(
        xxhash64(lit(0), *keys).alias("group"),
        *(column.alias(f"order_{index}") for index, column in enumerate(order_cols)),
    )
    keyed_df = df.withColumn("_place", sort_key)
    bounds, bound_groups = _sample_range_bounds(keyed_df, n_rows)
    is_split = _is_in("_place.group", set(bound_groups))
    slice_id = when(
        is_split, _search_range_bounds(bounds, len(bound_groups))
    ).otherwise(0)
    sliced_df = keyed_df.withColumn("_slice", slice_id)
    offsets = _slice_offsets(sliced_df.filter(is_split), keys)

    rank_in_slice = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    row_index = coalesce("_offset", lit(0)) + rank_in_slice - 1
    joined_df = sliced_df.join(broadcast(offsets), [*keys, "_slice"], "left")
    return joined_df.select(*df.columns, row_index.alias(name))


def _sample_range_bounds(keyed_df: DataFrame, n_rows: int) -> tuple[Column, list[int]]:
    """Return sorted, evenly spaced range bounds from a capped sample, and their group hashes."""
    parallelism = keyed_df.sparkSession.sparkContext.defaultParallelism
    n_slices = min(max(2 * parallelism, math.ceil(n_rows / SLICE_ROWS)), MAX_SLICES)
    bounds_json, bound_groups = (
        keyed_df.sample(min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows), seed=0)
        .selectExpr("sort_array(collect_list(_place)) AS drawn")
        .selectExpr(f"filter(drawn, (place, i) -> i % {SAMPLES_PER_SLICE} = 0) AS cuts")
        .selectExpr("to_json(cuts)", "cuts.group")
        .first()
    )
    return (
        from_json(lit(bounds_json), ArrayType(keyed_df.schema["_place"].dataType)),
        bound_groups,
    )


def _search_range_bounds(bounds: Column, n_bounds: int) -> Column:
    """Count the range bounds at or below a row's sort key (`_place`) using binary search.

    The loop is a single expression: with a projection per step, planning time grows exponentially.
    """

    def advance(index: Column, step: Column) -> Column:
        can_advance = try_element_at(bounds, index + step) <= col("_place")
        return when(can_advance, index + step).otherwise(index)

    step_sizes = [1 << bit for bit in reversed(range(max(n_bounds.bit_length(), 1)))]
    return aggregate(lit(step_sizes), lit(0), advance)


def _slice_offsets(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each slice's row offset within its group. Returns at most two rows per bound."""
    sizes = sliced_df.groupBy(*keys, "_slice").agg(count("*").alias("_offset"))
    running_totals, offsets = Counter(), []
    for *group, slice_id, size in sorted(
        sizes.collect(), key=lambda row: row["_slice"]
    ):
        offsets.append((*group, slice_id, running_totals[repr(group)]))
        running_totals[repr(group)] += size
    return create_small_dataframe(sliced_df.sparkSession, offsets, sizes.schema)
