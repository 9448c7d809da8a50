"""Distance computations between a block of vectors and a small set of cluster centers."""

from __future__ import annotations

import numpy as np

# Error bound for squared distances computed by matrix product, relative to the squared norms.
MATMUL_ERROR_BOUND = 1e-12

# Quantization step: values are summed as a multiple of this step plus a remainder.
COARSE_STEP = 2.0**-16


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared distances along the last axis, summed in order so equal inputs tie exactly."""
    return sum((left[..., dim] - right[..., dim]) ** 2 for dim in range(left.shape[-1]))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest center, breaking ties by lowest index.

    A single matrix product assigns most vectors. Near-ties are recomputed from direct distances.
    """
    center_norms = squared_norms(centers)
    scores = (-2 * centers) @ vectors.T
    scores += center_norms[:, None]
    tolerance = MATMUL_ERROR_BOUND * (squared_norms(vectors) + center_norms.max())
    candidates = scores <= scores.min(axis=0) + tolerance
    labels = candidates.argmax(axis=0)
    is_ambiguous = np.count_nonzero(candidates, axis=0) != 1
    labels[is_ambiguous] = squared_distances(
        vectors[is_ambiguous, None], centers
    ).argmin(axis=1)
    return labels.astype(np.int32)


def member_sums(vectors: np.ndarray, center_sets: list[np.ndarray]) -> list[np.ndarray]:
    """For each center set, return one row per center: member count, coarse sums, remainder sums.

    The coarse parts sum exactly, and the rounding error of the remainders is far below the
    precision of a mean. The means are therefore independent of how the rows are partitioned.
    """
    coarse = np.rint(vectors / COARSE_STEP) * COARSE_STEP
    terms = np.hstack([np.ones((len(vectors), 1)), coarse, vectors - coarse])
    return [
        (nearest_center(vectors, centers) == np.arange(len(centers))[:, None]).astype(
            float
        )
        @ terms
        for centers in center_sets
    ]


def update_centers(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Recompute each center as the mean of its cluster. Empty clusters keep their center."""
    counts, coarse, remainder = np.hsplit(sums, [1, 1 + centers.shape[1]])
    safe_counts = np.maximum(counts, 1)
    return np.where(counts > 0, coarse / safe_counts + remainder / safe_counts, centers)


def silhouettes(
    vectors: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's next-best cluster and its silhouette score using squared distance.

    The mean squared distance to a cluster's members equals the squared distance to their mean plus
    their total variance, so no pairwise distances are needed.
    """
    rows = np.arange(len(vectors))
    mean_distances = squared_distances(vectors, means[:, None]) + variances[:, None]
    within = (
        mean_distances[labels, rows] * sizes[labels] / np.maximum(sizes[labels] - 1, 1)
    )
    mean_distances[labels, rows] = np.inf
    next_best = mean_distances.argmin(axis=0)
    between = mean_distances[next_best, rows]
    denom = np.maximum(within, between)
    is_defined = (sizes[labels] > 1) & (denom > 0)
    return next_best, np.divide(
        between - within, denom, out=np.zeros(len(rows)), where=is_defined
    )
