"""Partition vector space into cells with roughly equal track counts, for any number of tracks.

The top-level splits are computed on the driver from a bounded sample. If the resulting cells are
too large, each is split further on the executors using its own sample, one level at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tonegrove.kernels.arrays import to_matrix
from tonegrove.kernels.cells import (
    CellTree,
    Regions,
    find_cells_within_radius,
    group_cells,
    build_cell_tree,
)
from tonegrove.runtime import materialize
from tonegrove.skew import join_materialized

# A tree has at most about CELLS_PER_TREE cells and is built from DRAWS_PER_CELL samples per cell.
CELL_TRACKS = 2048
DRAWS_PER_CELL = 32
CELLS_PER_TREE = 32_768

# Cells are grouped into about N_REGIONS regions, or more if one would exceed REGION_CELLS cells.
N_REGIONS = 16
REGION_CELLS = 128

# For tree traversal, a cell's rows are salted (the `lane` column) into groups of about this size.
LANE_ROWS = 100_000

_TREE_SCHEMA = """cell bigint, child array<bigint>, dim array<bigint>, cut array<double>,
    lo array<double>, hi array<double>"""


@dataclass
class CellIndex:
    """The `top` tree, plus one table per deeper level holding the subtree of each split cell."""

    top: CellTree
    levels: list[DataFrame] = field(default_factory=list)

    @staticmethod
    def grow(points: DataFrame, n_zones: int) -> CellIndex:
        """Build an index from materialized rows of `track_id`, `scaled` and `zone` < `n_zones`."""
        target_fraction = DRAWS_PER_CELL / CELL_TRACKS
        fraction = CELLS_PER_TREE * DRAWS_PER_CELL / max(points.count(), 1)

        def sample_points() -> DataFrame:
            track_hash = pmod(xxhash64("track_id"), lit(2**48))
            return points.filter(track_hash < min(fraction, target_fraction) * 2**48)

        sample = sample_points().toArrow().sort_by("track_id")
        vectors = to_matrix(sample["scaled"]) if len(sample) else np.empty((0, 0))
        vectors_by_zone = [
            vectors[sample["zone"].to_numpy() == zone] for zone in range(n_zones)
        ]
        index = CellIndex(build_cell_tree(vectors_by_zone, DRAWS_PER_CELL))
        while fraction < target_fraction:
            fraction *= CELLS_PER_TREE
            index.levels.append(
                materialize(_build_trees(index.locate(sample_points())))
            )
        return index

    def regions(self) -> Regions:
        """Group cells into regions that fit in one task. Cells at deeper levels are not grouped."""
        cells_per_region = math.ceil(np.count_nonzero(self.top.child < 0) / N_REGIONS)
        return group_cells(
            self.top, 1 if self.levels else min(cells_per_region, REGION_CELLS)
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `cell` that contains each row's `scaled` vector within its `zone`."""
        return self.reach(df.withColumn("sq_reach", lit(-np.inf)))

    def reach(self, df: DataFrame) -> DataFrame:
        """Explode each row over its own `cell` and all cells within squared radius `sq_reach`.

        The `sq_reach` column is dropped from the result.
        """
        df = df.withColumn("cell", explode(_cells_within_radius(self.top)))
        for trees in self.levels:
            df = _assign_child_cells(materialize(df), trees)
        return df.drop("sq_reach")


def _cells_within_radius(tree: CellTree) -> Column:
    @arrow_udf("array<bigint>")
    def find_cells(vectors: pa.Array, zones: pa.Array, sq_radii: pa.Array) -> pa.Array:
        row_indices, cells = find_cells_within_radius(
            tree, to_matrix(vectors), zones.to_numpy(), sq_radii.to_numpy()
        )
        offsets = row_indices.searchsorted(np.arange(len(vectors) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cells.astype(np.int64))

    return find_cells("scaled", "zone", "sq_reach")


def _build_trees(sample_df: DataFrame) -> DataFrame:
    def build_tree(group: pa.Table) -> pa.Table:
        tree = build_cell_tree(
            [to_matrix(group.sort_by("track_id")["scaled"])], DRAWS_PER_CELL
        )
        arrays = {name: [array] for name, array in tree._asdict().items()}
        return pa.table({"cell": group["cell"][:1], **arrays})

    return sample_df.groupBy("cell").applyInArrow(build_tree, _TREE_SCHEMA)


def _assign_child_cells(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Assign rows to the children of their cell. Cells too sparse to have a tree are not split."""
    salt_counts = materialize(
        df.groupBy("cell").agg(ceil(count("*") / LANE_ROWS).alias("lanes"))
    )
    salt = pmod(xxhash64(*df.columns), "lanes").alias("lane")
    df = join_materialized(df, salt_counts, ["cell"]).select(*df.columns, salt)
    trees = trees.join(salt_counts, "cell").withColumn(
        "lane", expr("explode(sequence(0L, lanes - 1))")
    )

    def traverse_tree(group: pa.Table, tree_table: pa.Table) -> pa.Table:
        row_indices = np.arange(len(group))
        nodes = np.zeros(len(group), np.int32)
        if len(group) and len(tree_table):
            tree = CellTree(
                *(tree_table[name][0].values.to_numpy() for name in CellTree._fields)
            )
            vectors = to_matrix(group["scaled"])
            sq_radii = group["sq_reach"].to_numpy()
            row_indices, nodes = find_cells_within_radius(
                tree, vectors, nodes, sq_radii
            )
        return group.take(row_indices).append_column("node", pa.array(nodes))

    schema = StructType([*df.schema]).add("node", "integer")
    cogrouped = df.groupBy("cell", "lane").cogroup(trees.groupBy("cell", "lane"))
    assigned_df = cogrouped.applyInArrow(traverse_tree, schema)
    return assigned_df.withColumn("cell", xxhash64("cell", "node")).drop("lane", "node")
