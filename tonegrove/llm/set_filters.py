"""Building blocks for an exact Jaccard set-similarity join, using only DataFrame functions.

Tokens are 64-bit hashes. Every step is either an aggregation with a map-side combine, or a join of
two materialized tables whose skewed keys are split by adaptive query execution.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tonegrove.llm.scratch import ScratchSpace

# The prefix filter extends the minimum prefix by one token per this many tokens in the set.
SPARE_EVERY = 32


def _div(dividend, divisor: int):
    if isinstance(dividend, Column):
        return call_function("div", dividend, lit(divisor))
    return dividend // divisor


class JaccardThreshold:
    """A Jaccard threshold with exact integer bounds. Sizes are int64 columns, arrays or scalars."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold lies above 0 and at most at 1.")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def accepts(self, overlap, size, other_size):
        """Return whether two sets that share `overlap` tokens meet the threshold."""
        return overlap * (self.part + self.whole) >= (size + other_size) * self.part

    def least_overlap(self, size):
        """Return the minimum number of tokens a set must share with a similar set."""
        return _div(size * self.part + self.whole - 1, self.whole)

    def largest_partner(self, size, n_missing=0):
        """Return the maximum size of a similar set that lacks `n_missing` of this set's tokens."""
        return _div((size - n_missing) * (self.part + self.whole), self.part) - size

    def most_differences(self, size, other_size):
        """Return the maximum size of the symmetric difference of two similar sets."""
        return _div(
            (size + other_size) * (self.whole - self.part), self.part + self.whole
        )

    def screening_length(self, size):
        """Return the prefix length that `apply_prefix_filter` needs for a set of this size."""
        return size - self.least_overlap(size) + 1 + _div(size, SPARE_EVERY)


def deduplicate_sets(occurrences: DataFrame, *value_columns: str) -> DataFrame:
    """Return one row per `digest`: a new `set_id`, minimum `place`, `n_copies` and `value_columns`.

    The ids are non-deterministic, so the result must be materialized before use.
    """
    aggregations = [F.min("place").alias("place"), count("*").alias("n_copies")]
    aggregations += [any_value(column).alias(column) for column in value_columns]
    distinct = occurrences.groupBy("digest").agg(*aggregations)
    return distinct.withColumn("set_id", monotonically_increasing_id())


def apply_prefix_filter(
    sets: DataFrame, jaccard: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """Filter a table of distinct sets, dropping those that provably have no similar set.

    Each set has a `size` and a `prefix` of its smallest tokens. The first common tokens of two
    similar sets appear in both prefixes, so a set with too few shared prefix tokens can be pruned.
    """
    tokens = sets.select("set_id", explode("prefix").alias("token"))
    shared = scratch.table(
        tokens.groupBy("token").count().filter("count > 1").select("token")
    )
    shared_counts = tokens.join(shared, "token", "left_semi").groupBy("set_id").count()
    n_extra = _div(jaccard.least_overlap(col("size")), SPARE_EVERY)
    return (
        sets.join(shared_counts, "set_id")
        .filter(col("count") > n_extra)
        .drop("count", "prefix")
    )


def group_tokens_by_frequency(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Group each set's shared tokens and rank the groups by ascending frequency.

    `sets` has `holder` (the set id), `size` and `tokens`. Tokens that occur in exactly the same
    sets are interchangeable, so they form one group. Each output row has a `holder`, its `size`,
    and a group's id (`run`), frequency (`n_holders`), `n_tokens` and `position`. The position is
    the number of the set's tokens that precede the group, including tokens unique to the set.
    """
    tokens = sets.select("holder", "size", explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("holder")).alias("run")
    )
    groups = frequencies.filter("n_holders > 1").groupBy("n_holders", "run")
    groups = scratch.table(
        groups.agg(F.min("token").alias("token"), count("*").alias("n_tokens"))
    )
    descending_window = Window.partitionBy("holder").orderBy(
        desc("n_holders"), desc("run")
    )
    position = col("size") - F.sum("n_tokens").over(descending_window)
    return tokens.join(groups, "token").withColumn("position", position).drop("token")
