"""In-memory M-tree (Ciaccia, Patella and Zezula, 1997) over integer vectors, local to one task.

The inner product is not a metric, so each vector is augmented with an extra coordinate (its lift)
that gives all vectors the same norm. Queries have a lift of 0, so nearer vectors score higher.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Pruning tolerance, relative to the vector norms, to allow for floating-point error in distances.
_SLACK = 1e-6


class Page(NamedTuple):
    """A tree node. `targets` holds vector ids in a leaf and child page indices otherwise."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Build a balanced tree with at most `capacity` entries per page. The root is the last page."""
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, lifts])
    pages: list[Page] = []

    def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - point, axis=1)

    def split(rows: np.ndarray, n_groups: int) -> list[np.ndarray]:
        """Split by rank along the axis between two distant pivots, so duplicates divide evenly."""
        if n_groups == 1:
            return [rows]
        pivot_a = points[rows[distances(rows, points[rows[0]]).argmax()]]
        pivot_b = points[rows[distances(rows, pivot_a).argmax()]]
        rows = rows[np.argsort(points[rows] @ (pivot_b - pivot_a))]
        n_left = n_groups // 2
        split_index = len(rows) * n_left // n_groups
        return split(rows[:split_index], n_left) + split(
            rows[split_index:], n_groups - n_left
        )

    def add_page(rows: np.ndarray, parent: np.ndarray, rows_per_child: int) -> int:
        if rows_per_child == 1:
            entries = rows
            targets = ids[rows]
            radii = np.zeros(len(rows))
        else:
            groups = split(rows, math.ceil(len(rows) / rows_per_child))
            entries = [
                group[distances(group, points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            children = list(zip(groups, points[entries]))
            radii = np.array([distances(*child).max() for child in children])
            targets = np.array(
                [add_page(*child, rows_per_child // capacity) for child in children]
            )
        parent_distances = distances(entries, parent)
        pages.append(
            Page(
                rows_per_child == 1,
                targets,
                vectors[entries],
                lifts[entries],
                parent_distances,
                radii,
            )
        )
        return len(pages) - 1

    rows_per_child = 1
    while rows_per_child * capacity < len(ids):
        rows_per_child *= capacity
    add_page(np.arange(len(ids)), np.zeros(points.shape[1]), rows_per_child)
    return pages


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, bound: float
) -> np.ndarray:
    """Compute exact inner products, clipped to int64. Their magnitude must not exceed `bound`."""
    if bound < 2**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(LOWEST + 1, HIGHEST).astype(np.int64)


class BestFirstSearch:
    """Batched best-first search for each query's top `k` scores; ties go to the smaller id.

    Each query has its own priority queue of pages, ordered by a lower bound on the distance to any
    vector in their subtree. In each round it visits its nearest pages, twice as many as in the
    previous round. Queries that visit the same page share one matrix multiplication.

    Results are stored in `scores` and `ids`, best first. Unfilled slots have the score `LOWEST`.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.pages = pages
        self.own_ids = query_ids
        self.queries = queries
        self.scores = np.full((len(queries), k), LOWEST)
        self.ids = np.full((len(queries), k), HIGHEST)
        self.n_computed = 0

        root = pages[-1]
        lifted_norm = math.hypot(np.linalg.norm(root.vectors[0]), root.lifts[0])
        query_norms = np.linalg.norm(queries, axis=1)
        self._largest_score = query_norms.max() * lifted_norm
        self._squares = query_norms**2 + lifted_norm**2
        self._slack = _SLACK * (query_norms + lifted_norm)
        # Search radius per query: the distance to its k-th best vector so far.
        self._reach = np.full(len(queries), np.finfo(np.float64).max)
        self._queued = np.full((len(queries), len(pages)), np.inf)
        self._to_parent = np.zeros_like(self._queued)
        self._queued[:, -1], self._to_parent[:, -1] = 0, query_norms

        active = np.arange(len(queries))
        pages_per_query = 1
        while len(active):
            self._open_nearest(active, min(pages_per_query, len(pages)))
            active = active[self._queued[active].min(axis=1) <= self._reach[active]]
            pages_per_query *= 2

    def _open_nearest(self, active: np.ndarray, pages_per_query: int) -> None:
        pages = np.argpartition(self._queued[active], pages_per_query - 1)[
            :, :pages_per_query
        ].ravel()
        order = np.argsort(pages, kind="stable")
        pages = pages[order]
        queries = np.repeat(active, pages_per_query)[order]
        starts = np.flatnonzero(np.diff(pages, prepend=-1))
        for start, end in pairwise([*starts, len(pages)]):
            page_index = pages[start]
            page_queries = queries[start:end]
            in_radius = (
                self._queued[page_queries, page_index] <= self._reach[page_queries]
            )
            if in_radius.any():
                self._queued[page_queries[in_radius], page_index] = np.inf
                self._open(page_index, page_queries[in_radius])

    def _open(self, page_index: int, queries: np.ndarray) -> None:
        page = self.pages[page_index]
        # Prune entries by the triangle inequality on stored distances before computing products.
        lower_bounds = (
            np.abs(self._to_parent[queries, page_index, None] - page.parent_distances)
            - page.radii
        )
        is_candidate = lower_bounds <= self._reach[queries, None]
        queries = queries[is_candidate.any(axis=1)]
        entries = is_candidate.any(axis=0)
        scores = inner_products(
            self.queries[queries], page.vectors[entries], self._largest_score
        )
        self.n_computed += scores.size
        if page.is_leaf:
            self._offer(queries, page.targets[entries], scores)
        else:
            distances = self._distances(queries[:, None], scores)
            cells = np.ix_(queries, page.targets[entries])
            self._queued[cells], self._to_parent[cells] = (
                distances - page.radii[entries],
                distances,
            )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.own_ids[queries, None] == ids] = LOWEST
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        improved = ((scores > kth_score) | (scores == kth_score) & (ids < kth_id)).any(
            axis=1
        )
        queries = queries[improved]
        scores = np.hstack([self.scores[queries], scores[improved]])
        ids = np.hstack(
            [self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_k, axis=1)
        filled = queries[self.scores[queries, -1] > LOWEST + 1]
        self._reach[filled] = (
            self._distances(filled, self.scores[filled, -1]) + self._slack[filled]
        )

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * scores, 0))
