"""K-d tree cells used as shuffle keys, and nearest-neighbour search within those cells."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tonegrove.kernels.centers import squared_distances, squared_norms

# Distances computed per batch; small enough to fit in the CPU cache.
DISTANCE_BATCH_SIZE = 1 << 18

# Conservative bound on the relative error of a float32 dot product in up to 100 dimensions.
PREFILTER_ERROR_BOUND = 1e-4

# Search radius multiplier that absorbs rounding error in the distance to a cell.
RADIUS_MARGIN = 1 + 1e-9


class CellTree(NamedTuple):
    """K-d trees built from median splits of a sample. Node z is zone z's root; leaves are cells.

    An internal node routes values below `cut` in dimension `dim` to node `child` and the rest to
    `child + 1`. `lo` and `hi` are the node's bounds in that dimension. A leaf has child -1.
    """

    child: np.ndarray
    dim: np.ndarray
    cut: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


def build_cell_tree(samples: list[np.ndarray], leaf_size: int) -> CellTree:
    """Recursively split each zone's sample at the median of its highest-variance dimension.

    A node becomes a leaf when it has at most `leaf_size` points or all its points are identical.
    """
    pending = [(sample, {}) for sample in samples]
    nodes = []
    while len(nodes) < len(pending):
        (sample, bounds), pending[len(nodes)] = pending[len(nodes)], None
        if len(sample) <= leaf_size or (sample == sample[0]).all():
            nodes.append((-1, 0, 0.0, 0.0, 0.0))
            continue
        is_splittable = (sample != sample[0]).any(axis=0)
        dim = int(np.where(is_splittable, sample.var(axis=0), -1).argmax())
        values = np.sort(sample[:, dim])
        threshold = max(values[len(values) // 2], values[values > values[0]][0])
        lo, hi = bounds.get(dim, (-np.inf, np.inf))
        is_left = sample[:, dim] < threshold
        nodes.append((len(pending), dim, threshold, lo, hi))
        pending.append((sample[is_left], {**bounds, dim: (lo, threshold)}))
        pending.append((sample[~is_left], {**bounds, dim: (threshold, hi)}))
    return CellTree(*map(np.array, zip(*nodes)))


def find_cells_within_radius(
    tree: CellTree, vectors: np.ndarray, zones: np.ndarray, sq_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each vector's own cell and all other cells within its radius.

    Return parallel arrays of row indices and cell ids, sorted by row.
    """
    rows = np.arange(len(vectors))
    nodes = zones
    sq_dists = np.zeros(len(vectors))
    matches = []
    while len(rows):
        is_internal = tree.child[nodes] >= 0
        matches.append((rows[~is_internal], nodes[~is_internal]))
        rows = rows[is_internal]
        nodes = nodes[is_internal]
        sq_dists = sq_dists[is_internal]
        values = vectors[rows, tree.dim[nodes]]
        is_right = values >= tree.cut[nodes]
        child = tree.child[nodes]
        offsets = values - values.clip(tree.lo[nodes], tree.hi[nodes])
        far_sq_dists = sq_dists - offsets**2 + (values - tree.cut[nodes]) ** 2
        visit_far = far_sq_dists <= sq_radii[rows] * RADIUS_MARGIN
        rows = np.concatenate([rows, rows[visit_far]])
        nodes = np.concatenate([child + is_right, (child + ~is_right)[visit_far]])
        sq_dists = np.concatenate([sq_dists, far_sq_dists[visit_far]])
    rows, cells = map(np.concatenate, zip(*matches))
    order = rows.argsort(kind="stable")
    return rows[order], cells[order].astype(np.int32)


class Regions(NamedTuple):
    """Subtrees of up to `n_cells` neighbouring cells, each identified by its root node.

    `of_node` maps every node of `tree` to its region, or to -1 for nodes above the region roots.
    """

    tree: CellTree
    of_node: np.ndarray
    n_cells: int

    def opened(self, region: int = -1) -> CellTree:
        """Return the tree with every region except `region` collapsed into a single cell."""
        is_expanded = np.isin(self.of_node, [-1, region])
        return self.tree._replace(child=np.where(is_expanded, self.tree.child, -1))


def group_cells(tree: CellTree, max_cells: int) -> Regions:
    """Group cells into the largest subtrees that have at most `max_cells` leaves."""
    internal_nodes = np.flatnonzero(tree.child >= 0)
    sizes = np.ones(len(tree.child), int)
    for node in internal_nodes[::-1]:
        sizes[node] = sizes[tree.child[node]] + sizes[tree.child[node] + 1]
    region_by_node = np.where(sizes <= max_cells, np.arange(len(sizes)), -1)
    for node in internal_nodes[sizes[internal_nodes] <= max_cells]:
        region_by_node[tree.child[node] : tree.child[node] + 2] = region_by_node[node]
    return Regions(tree, region_by_node, max_cells)


def iter_cell_candidates(
    query_rows: np.ndarray,
    query_cells: np.ndarray,
    point_cells: np.ndarray,
    excluded: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each cell's query indices, point indices and excluded pairs (as cell-local indices).

    `query_rows` and `query_cells` pair each query with the cells to search, sorted by row.
    `point_cells` holds the cell of each point.
    """
    for cell in np.intersect1d(point_cells, query_cells):
        query_idx = query_rows[query_cells == cell]
        point_idx = np.flatnonzero(point_cells == cell)
        pairs = excluded[point_cells[excluded[:, 1]] == cell]
        queries, points = pairs[np.isin(pairs[:, 0], query_idx)].T
        pairs = np.column_stack(
            [query_idx.searchsorted(queries), point_idx.searchsorted(points)]
        )
        yield query_idx, point_idx, pairs


class _DistancePrefilter:
    """Approximate squared query-to-point distances with a float32 matrix product and error bounds.

    Distances are in multiples of `unit`. `excluded` lists the (query, point) index pairs that
    must not match; their distances are set to NaN.
    """

    def __init__(
        self, queries: np.ndarray, points: np.ndarray, excluded: np.ndarray
    ) -> None:
        origin = points[len(points) // 2]
        queries = queries - origin
        points = points - origin
        scale = max(np.abs(queries).max(), np.abs(points).max(), 1e-100)
        queries = queries / scale
        points = points / scale
        self.unit = scale**2
        self._norms = squared_norms(queries)
        self._left = np.column_stack(
            [queries, self._norms, np.ones(len(queries))]
        ).astype("f4")
        right = [-2 * points.T, np.ones(len(points)), squared_norms(points)]
        self._right = np.ascontiguousarray(np.vstack(right), "f4")
        self._barred = excluded[excluded[:, 0].argsort()]

    def runs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch as a slice, with its approximate distances to all points."""
        step = max(1, DISTANCE_BATCH_SIZE // self._right.shape[1])
        for start in range(0, len(self._left), step):
            approx_dists = self._left[start : start + step] @ self._right
            pairs = self._barred[
                slice(*self._barred[:, 0].searchsorted([start, start + step]))
            ]
            approx_dists[pairs[:, 0] - start, pairs[:, 1]] = np.nan
            yield slice(start, start + step), approx_dists

    def widened(self, batch: slice, distances: np.ndarray) -> np.ndarray:
        """Add the maximum approximation error to each query's distance."""
        return distances + PREFILTER_ERROR_BOUND * (
            np.abs(distances) + self._norms[batch] + 1e-30
        )

    def enclosing(self, batch: slice, approx_dists: np.ndarray, n: int) -> np.ndarray:
        """Return an upper bound on each query's `n`-th nearest distance; inf if too few points."""
        if approx_dists.shape[1] < n:
            return np.full(len(approx_dists), np.inf)
        return self.widened(
            batch, np.fmin(np.partition(approx_dists, n - 1)[:, n - 1], np.inf)
        )


def enclosing_radii(
    queries: np.ndarray, points: np.ndarray, excluded: np.ndarray, n: int
) -> np.ndarray:
    """Return a squared radius per query that contains `n` points; inf if there are too few."""
    prefilter = _DistancePrefilter(queries, points, excluded)
    return (
        np.concatenate([prefilter.enclosing(*batch, n) for batch in prefilter.runs()])
        * prefilter.unit
    )


def closest_points(
    queries: np.ndarray,
    sq_radii: np.ndarray,
    points: np.ndarray,
    excluded: np.ndarray,
    n: int,
) -> tuple[np.ndarray, ...]:
    """Find each query's `n` nearest points within its radius.

    Return query indices, point indices and exact squared distances. Exact distances are computed
    only for pairs that pass the prefilter. Ties preserve the input order of the points.
    """
    prefilter = _DistancePrefilter(queries, points, excluded)
    matches = []
    for batch, approx_dists in prefilter.runs():
        limits = np.fmin(sq_radii[batch] / prefilter.unit, np.inf)
        is_candidate = (
            approx_dists <= prefilter.widened(batch, limits).astype("f4")[:, None]
        )
        if np.count_nonzero(is_candidate) > 3 * n * len(is_candidate):
            is_candidate &= (
                approx_dists
                <= prefilter.widened(
                    batch, prefilter.enclosing(batch, approx_dists, n)
                )[:, None]
            )
        rows, columns = np.divmod(
            np.flatnonzero(is_candidate) + batch.start * len(points), len(points)
        )
        distances = squared_distances(queries[rows], points[columns])
        top_idx = np.lexsort((distances, rows))[
            np.arange(len(rows)) - rows.searchsorted(rows) < n
        ]
        matches.append((rows[top_idx], columns[top_idx], distances[top_idx]))
    return tuple(map(np.concatenate, zip(*matches)))


def closest_in_cells(
    queries: np.ndarray,
    sq_radii: np.ndarray,
    points: np.ndarray,
    cells: Iterator[tuple[np.ndarray, ...]],
    n: int,
) -> tuple[np.ndarray, ...]:
    """Run `closest_points` on each cell from `iter_cell_candidates`; keep the top `n` per query."""
    nearest_idx = np.full((len(queries), n), len(points))
    distances = np.full(nearest_idx.shape, np.nan)
    for query_idx, point_idx, excluded in cells:
        radii = np.fmin(sq_radii[query_idx], distances[query_idx, -1])
        rows, match_idx, match_dists = closest_points(
            queries[query_idx], radii, points[point_idx], excluded, n
        )
        matched_queries, starts, row = np.unique(
            query_idx[rows], return_index=True, return_inverse=True
        )
        merged_idx = np.pad(
            nearest_idx[matched_queries], [(0, 0), (0, n)], constant_values=len(points)
        )
        merged_dists = np.pad(
            distances[matched_queries], [(0, 0), (0, n)], constant_values=np.nan
        )
        column = n + np.arange(len(rows)) - starts[row]
        merged_idx[row, column], merged_dists[row, column] = (
            point_idx[match_idx],
            match_dists,
        )
        top_idx = np.lexsort((merged_idx, merged_dists))[:, :n]
        nearest_idx[matched_queries] = np.take_along_axis(merged_idx, top_idx, 1)
        distances[matched_queries] = np.take_along_axis(merged_dists, top_idx, 1)
    is_found = nearest_idx < len(points)
    return is_found.nonzero()[0], nearest_idx[is_found], distances[is_found]
