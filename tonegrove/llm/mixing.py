"""Corpus mixing with hierarchical target weights, such as by domain, language and source.

A token budget is allocated top-down in proportion to the weights. A node's shortfall is
redistributed to its siblings first, and only the remainder to higher levels. Each leaf then fills
its quota by sampling its documents in a seeded random order that changes every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tonegrove.llm.rows import row_key, temp_column_name
from tonegrove.llm.scratch import ScratchSpace
from tonegrove.runtime import materialize
from tonegrove.skew import join_lookup, join_materialized

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Level:
    """One level of the weight tree. Rows are assigned to nodes by `by`, cast to a string.

    A node's weight is looked up in `weights` by its full path, such as `("web", "en")`, then by
    its own name, falling back to `default`. Weights are relative among siblings.
    """

    by: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight_of(self, path: Column) -> Column:
        def lookup_weight(key_type: type, key: Column) -> list[Column]:
            pairs = [
                (lit(list(name) if key_type is tuple else name), lit(float(weight)))
                for name, weight in self.weights.items()
                if isinstance(name, key_type)
            ]
            entries = [entry for pair in pairs for entry in pair]
            return [try_element_at(create_map(*entries), key)] if pairs else []

        overrides = [
            *lookup_weight(tuple, path),
            *lookup_weight(str, element_at(path, -1)),
        ]
        return coalesce(*overrides, lit(float(self.default)))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[Level],
    tokens: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    budget: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    slice_rows: int = 1000,
) -> DataFrame:
    """Sample documents to the target weights, returning a row per document and zero-based `epoch`.

    `budget` uses the same unit as `tokens` and defaults to the corpus size. Each leaf is capped at
    `max_epochs` times its tokens, so a larger budget is not met. A leaf's last epoch ends at the
    document boundary nearest to its quota.

    Null is a valid node name. Documents with a null or non-positive token count and nodes with
    weight 0 are never sampled. Rows in a leaf with the same id and text are sampled together, and
    documents are never truncated. Empty input returns no rows. An existing `epoch` column is
    overwritten.

    To avoid a full sort, each epoch's sampling keys are range-partitioned into slices of about
    `slice_rows` rows, and only the slice in which the quota is reached is sorted.
    """
    names = [
        col(level.by) if isinstance(level.by, str) else level.by for level in levels
    ]
    path = array(*(name.cast("string") for name in names))
    doc_hash = xxhash64(lit(seed), *row_key(id_column, text_column))
    tokens = (col(tokens) if isinstance(tokens, str) else tokens).cast("bigint")

    with ScratchSpace(documents.sparkSession) as scratch:
        doc_sizes = documents.select(
            path.alias("path"), doc_hash.alias("id"), tokens.alias("tokens")
        )
        doc_sizes = scratch.table(doc_sizes).filter(col("tokens") > 0)
        totals = F.sum("tokens").alias("available"), count("*").alias("n_rows")
        leaves = scratch.table(doc_sizes.groupBy("path").agg(*totals))
        plan = allocate_quotas(leaves, levels, budget, max_epochs).selectExpr(
            "path",
            "CAST(quota DIV available AS int) AS full_epochs",
            "quota % available AS rest",
            f"ceil(n_rows / {slice_rows}) AS n_slices",
        )
        cutoffs = materialize(
            _with_sampling_cutoffs(doc_sizes, scratch.table(plan), scratch)
        )

    path_column = temp_column_name()
    cutoff_column = temp_column_name()
    cutoffs = cutoffs.select(
        col("path").alias(path_column),
        struct("full_epochs", "last_draw").alias(cutoff_column),
    )
    joined = join_materialized(
        documents.withColumn(path_column, path), cutoffs, [path_column]
    )
    full_epochs = col(cutoff_column)["full_epochs"]
    in_partial_epoch = (
        _sampling_key(doc_hash, full_epochs) <= col(cutoff_column)["last_draw"]
    )
    last_epoch = full_epochs - when(in_partial_epoch, 0).otherwise(1)
    sampled = joined.filter(last_epoch >= 0).filter(tokens > 0)
    return sampled.withColumn("epoch", explode(sequence(lit(0), last_epoch))).drop(
        path_column, cutoff_column
    )


def allocate_quotas(
    leaves: DataFrame, levels: Sequence[Level], budget: int | None, max_epochs: float
) -> DataFrame:
    """Add a token `quota` to each leaf, given its `path` and `available` token count."""
    paths = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    min_weight = least(
        lit(1.0), *(level.weight_of(path) for level, path in zip(levels, paths))
    )
    capacity = when(min_weight > 0, floor(col("available") * max_epochs)).otherwise(0)
    total = F.sum("available") if budget is None else F.max(lit(budget))
    shares = leaves.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        total.alias("share")
    )

    for depth, (level, path) in enumerate(zip(levels, paths)):
        children = leaves.groupBy(path.alias("node")).agg(
            F.sum(capacity).alias("capacity")
        )
        children = children.filter(col("capacity") > 0).withColumns(
            {
                "weight": level.weight_of(col("node")),
                "parent": F.slice("node", 1, depth),
            }
        )
        shares = _split_budget(children.join(shares.toDF("parent", "budget"), "parent"))
    quotas = shares.selectExpr("node AS path", "CAST(round(share) AS bigint) AS quota")
    return leaves.join(quotas, "path", "left").fillna(0, "quota")


def _split_budget(children: DataFrame) -> DataFrame:
    """Compute each child's `share` of its parent's `budget` by weighted max-min fairness.

    Siblings get the same rate per unit of weight, up to their capacity, so they saturate in order
    of capacity / weight. Each child yields a candidate rate by assuming that only the children
    before it are saturated. The actual rate is the maximum of these candidates.
    """
    siblings = Window.partitionBy("parent")
    saturation_rate = col("capacity") / col("weight")
    preceding = siblings.orderBy(saturation_rate, "node").rowsBetween(*_PRECEDING_ROWS)
    remaining = siblings.orderBy(saturation_rate.desc(), desc("node"))
    remaining_budget = col("budget") - coalesce(
        F.sum("capacity").over(preceding), lit(0)
    )
    rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(remaining)
    )
    share = least("capacity", F.max("rate").over(siblings) * col("weight"))
    return rates.select("node", share.alias("share"))


def _sampling_key(doc_hash: Column | str, epoch: Column | str) -> Column:
    """Return a document's pseudorandom sort key for an epoch, in the range [0, 2 ** 63)."""
    return shiftrightunsigned(xxhash64(doc_hash, epoch), 1)


def _with_sampling_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `last_draw`, the sampling key cutoff of each leaf's partial epoch; null or -1 if none."""
    slice_width = expr(f"{(1 << 63) - 1} DIV n_slices")
    candidates = (
        join_lookup(doc_sizes, plan.filter(col("rest") > 0), ["path"])
        .withColumns({"draw": _sampling_key("id", "full_epochs"), "width": slice_width})
        .withColumn("slice", expr("draw - draw % width"))
    )

    def compute_remaining_quota(order_column: str, df: DataFrame) -> DataFrame:
        """Sum tokens by leaf and `order_column`, adding the quota `left` before each group."""
        totals = df.groupBy("path", "rest", *{"slice", order_column}).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy(order_column)
        ) - col("tokens")
        return totals.withColumn("left", col("rest") - preceding_tokens)

    boundary_slices = compute_remaining_quota("slice", candidates).filter(
        "left > 0 AND left <= tokens"
    )
    boundary_slices = scratch.table(
        boundary_slices.select("path", "slice", col("left").alias("rest"))
    )
    boundary_docs = compute_remaining_quota(
        "draw", join_lookup(candidates.drop("rest"), boundary_slices, ["path", "slice"])
    )
    cutoff = when(expr("2 * left >= tokens"), col("draw")).otherwise(col("slice") - 1)
    cutoffs = boundary_docs.groupBy("path").agg(F.max(cutoff).alias("last_draw"))
    return plan.join(cutoffs, "path", "left")
