"""A nearest-neighbour join that avoids a cross join of queries and tracks.

The vector space is partitioned into cells with roughly equal track counts. The first pass compares
each query with its own cell only, which yields a radius guaranteed to contain enough tracks. The
second pass searches only the cells that intersect this radius. As the catalog grows, these cells
shrink as a fraction of the total but grow in number. The shuffle key is therefore a region of
neighbouring cells: a query is shuffled once to each region it intersects, and the task routes it
to the cells within that region.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegrove.kernels.arrays import to_matrix
from tonegrove.kernels.cells import (
    Regions,
    find_cells_within_radius,
    closest_in_cells,
    enclosing_radii,
    iter_cell_candidates,
)
from tonegrove.operators.cell_index import CellIndex
from tonegrove.runtime import materialize
from tonegrove.skew import join_lookup, top_per_group

# Per-task limits: tracks for every four cells of a region, and queries plus excluded pairs for
# every eight. A region that exceeds them is split into multiple tiles.
TILE_TRACKS = 16_384
TILE_QUERIES = 16_384

# Fraction of the exact search radius used by an approximate search. On 10-dimensional vectors,
# recall is about 98% for catalogs from thousands to millions of tracks.
APPROXIMATE_RADIUS_FACTOR = 0.5


def find_nearest_tracks(
    queries: DataFrame,
    tracks: DataFrame,
    n: int,
    exclusions: DataFrame | None = None,
    reach: float = 1.0,
    n_zones: int = 1,
) -> DataFrame:
    """Return the `n` nearest tracks for each query.

    The result has `query_id`, `rank`, `track_id` and the exact `sq_distance`.

    `queries` has `query_id` and `scaled`; `tracks` has `track_id` and `scaled`. Ties are broken by
    lowest id. `exclusions` holds distinct (`query_id`, `track_id`) pairs that must not match. With
    multiple zones, both sides have a `zone` below `n_zones` and only match within the same zone.

    A `reach` of 1 is exact. A smaller value searches that fraction of the radius: every query still
    gets `n` tracks, each at most 1 / reach times as far as the true neighbour of the same rank.
    """
    return _rank_candidates(
        _find_candidates(queries, tracks, n, exclusions, reach, n_zones), n
    )


def find_similar_tracks(
    seeds: DataFrame, tracks: DataFrame, n: int, reach: float = 1.0, n_zones: int = 1
) -> DataFrame:
    """Like `find_nearest_tracks` for `seeds` that are rows of `tracks`, excluding self-matches."""
    queries = seeds.withColumnRenamed("track_id", "query_id")
    candidates = _find_candidates(queries, tracks, n + 1, None, reach, n_zones)
    return _rank_candidates(
        candidates.where("track_id <> query_id"), n
    ).withColumnRenamed("query_id", "seed_id")


def _rank_candidates(candidates: DataFrame, n: int) -> DataFrame:
    nearest = top_per_group(candidates, ["query_id"], ["sq_distance", "track_id"], n)
    return nearest.select("query_id", "rank", "track_id", "sq_distance")


def _find_candidates(
    queries: DataFrame,
    tracks: DataFrame,
    n: int,
    exclusions: DataFrame | None,
    reach: float,
    n_zones: int,
) -> DataFrame:
    """Return up to `n` candidate tracks per query from each tile it has to search."""
    if not 0 < reach <= 1:
        raise ValueError(
            f"The reach of a search lies above 0 and at most at 1, not at {reach}."
        )
    zone = (col("zone") if n_zones > 1 else lit(0)).alias("zone")
    id_field = f"query_id {queries.schema['query_id'].dataType.simpleString()}"

    track_points = tracks.select("track_id", "scaled", zone)
    track_points = materialize(_prune_duplicate_vectors(track_points, n, exclusions))
    index = CellIndex.grow(track_points, n_zones)
    regions = index.regions()
    index = CellIndex(regions.opened(), index.levels)
    query_points = queries.select("query_id", "scaled", zone)
    indexed = materialize(
        index.locate(track_points.unionByName(query_points, allowMissingColumns=True))
    )
    if exclusions is not None:
        track_cells = indexed.where("query_id IS NULL").select("track_id", "cell")
        indexed_exclusions = materialize(
            join_lookup(
                exclusions.select("query_id", "track_id"), track_cells, ["track_id"]
            )
        )
        indexed = indexed.unionByName(indexed_exclusions, allowMissingColumns=True)

    def compute_radii(
        tile_queries: pa.Table, tile_tracks: pa.Table, excluded_pairs: np.ndarray
    ) -> list:
        vectors = to_matrix(tile_queries["scaled"])
        radii = np.full(len(vectors), np.inf)
        if len(tile_tracks):
            candidates = to_matrix(tile_tracks["scaled"])
            own_cell_radii = np.full(len(vectors), -np.inf)
            for query_idx, track_idx, cell_exclusions in _group_by_cell(
                regions, tile_queries, own_cell_radii, tile_tracks, excluded_pairs
            ):
                radii[query_idx] = enclosing_radii(
                    vectors[query_idx], candidates[track_idx], cell_exclusions, n
                )
        return [
            tile_queries["query_id"],
            tile_queries["scaled"],
            tile_queries["zone"],
            radii,
        ]

    def search_tile(
        tile_queries: pa.Table, tile_tracks: pa.Table, excluded_pairs: np.ndarray
    ) -> list:
        if not len(tile_tracks):
            return [[], [], []]
        vectors = to_matrix(tile_queries["scaled"])
        radii = tile_queries["sq_radius"].to_numpy()
        candidates = to_matrix(tile_tracks["scaled"])
        cell_groups = _group_by_cell(
            regions, tile_queries, radii * reach**2, tile_tracks, excluded_pairs
        )
        query_idx, track_idx, distances = closest_in_cells(
            vectors, radii, candidates, cell_groups, n
        )
        return [
            tile_queries["query_id"].take(query_idx),
            tile_tracks["track_id"].take(track_idx),
            distances,
        ]

    # Any subset of a cell gives an upper bound on the radius, so the first pass needs only one shard.
    routes_schema = f"{id_field}, scaled array<double>, zone int, sq_radius double"
    routes = _per_tile(
        _assign_tiles(indexed, regions.n_cells).where("shard = 0"),
        compute_radii,
        routes_schema,
    )
    routes = routes.withColumn("sq_reach", col("sq_radius") * reach**2)
    # Probes outnumber routes, so materialize them only when computing them requires a shuffle.
    probes = (
        materialize(index.reach(routes))
        if index.levels
        else index.reach(materialize(routes))
    )
    tiles = _assign_tiles(
        indexed.where("track_id IS NOT NULL").unionByName(probes, True), regions.n_cells
    )
    return _per_tile(
        tiles, search_tile, f"{id_field}, track_id bigint, sq_distance double"
    )


def _group_by_cell(
    regions: Regions,
    queries: pa.Table,
    sq_reach: np.ndarray,
    tracks: pa.Table,
    excluded_pairs: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group a tile's queries, tracks and excluded pairs by the cells of its region."""
    if regions.n_cells == 1:
        return iter([(np.arange(len(queries)), np.arange(len(tracks)), excluded_pairs)])
    tree = regions.opened(tracks["cell"][0].as_py())

    def find_cells(
        points: pa.Table, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return find_cells_within_radius(
            tree, to_matrix(points["scaled"]), points["zone"].to_numpy(), sq_radii
        )

    _, track_cells = find_cells(tracks, np.full(len(tracks), -np.inf))
    return iter_cell_candidates(
        *find_cells(queries, sq_reach), track_cells, excluded_pairs
    )


def _prune_duplicate_vectors(
    points: DataFrame, n: int, exclusions: DataFrame | None
) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any result.

    Identical vectors tie, and ties are broken by lowest id. Only the first `n` duplicates are
    therefore needed, plus the maximum number excluded for any single query.
    """
    max_duplicates = n
    if exclusions is not None:
        vector_hashes = points.select("track_id", xxhash64("scaled").alias("vector"))
        excluded_duplicates = join_lookup(
            exclusions, vector_hashes, ["track_id"]
        ).groupBy("query_id", "vector")
        max_duplicates += (
            excluded_duplicates.count().agg(F.max("count")).first()[0] or 0
        )
    return top_per_group(points, ["zone", "scaled"], ["track_id"], max_duplicates).drop(
        "rank"
    )


def _assign_tiles(df: DataFrame, n_cells: int) -> DataFrame:
    """Salt each `cell`, a region of up to `n_cells`, by track (`shard`) and by query (`lane`).

    A track has no `query_id` and is replicated to every lane, a query has no `track_id` and is
    replicated to every shard, and an excluded pair goes to the one tile that contains both.
    Excluded pairs count as queries, so the owners of a popular track are spread across lanes too.
    """
    max_tracks = TILE_TRACKS * math.ceil(n_cells / 4)
    max_queries = TILE_QUERIES * math.ceil(n_cells / 8)
    bucket_counts = df.groupBy("cell").agg(
        expr(f"int(count_if(query_id IS NULL) DIV {max_tracks}) + 1 AS shards"),
        expr(f"int(count(query_id) DIV {max_queries}) + 1 AS lanes"),
    )

    def assign_salt(id_col: str, count_col: str) -> Column:
        hash_bucket = f"array(int(pmod(hash({id_col}), {count_col})))"
        return expr(
            f"explode(IF({id_col} IS NULL, sequence(0, {count_col} - 1), {hash_bucket}))"
        )

    return (
        join_lookup(
            df, bucket_counts.where("shards > 1 OR lanes > 1"), ["cell"], "left"
        )
        .fillna(1, ["shards", "lanes"])
        .withColumn("shard", assign_salt("track_id", "shards"))
        .withColumn("lane", assign_salt("query_id", "lanes"))
        .drop("shards", "lanes")
    )


def _per_tile(
    tiles: DataFrame,
    work: Callable[[pa.Table, pa.Table, np.ndarray], list],
    schema: str,
) -> DataFrame:
    """Apply `work` to each tile's queries, tracks (sorted by id) and excluded pairs (as indices)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(tile: pa.Table) -> pa.Table:
        has_query = pc.is_valid(tile["query_id"])
        has_track = pc.is_valid(tile["track_id"])
        queries = tile.filter(pc.invert(has_track))
        if not len(queries):
            return arrow_schema.empty_table()
        tracks = tile.filter(pc.invert(has_query)).sort_by("track_id")
        exclusions = tile.filter(pc.and_(has_query, has_track))
        positions = {
            "query": pc.index_in(exclusions["query_id"], queries["query_id"]),
            "track": pc.index_in(exclusions["track_id"], tracks["track_id"]),
        }
        excluded_pairs = np.column_stack(
            [column.to_numpy() for column in pa.table(positions).drop_null()]
        )
        return pa.table(work(queries, tracks, excluded_pairs), schema=arrow_schema)

    return tiles.groupBy("cell", "shard", "lane").applyInArrow(process_tile, schema)
