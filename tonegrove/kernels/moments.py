"""Mergeable means and scatter matrices, and principal component analysis based on them."""

from __future__ import annotations

import numpy as np

from tonegrove.models import Projection

# Row count, mean and scatter matrix (the sum of outer products of deviations from the mean).
Moments = tuple[int, np.ndarray, np.ndarray]

# Loadings within this tolerance of the largest count as tied when choosing a component's sign.
LOADING_TIE_TOLERANCE = 1e-9


def block_moments(vectors: np.ndarray) -> Moments:
    """Compute the moments of one block. Constant dimensions get an exact mean and zero scatter."""
    mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    centered = vectors - mean
    return len(vectors), mean, centered.T @ centered


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two blocks using the update of Chan, Golub and LeVeque (1979)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    n = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left * n_right / n)
    return (
        n,
        mean_left + delta * (n_right / n),
        scatter_left + scatter_right + scatter_between,
    )


def solve_projection(moments: Moments, n_components: int) -> Projection:
    """Compute the top principal components of the z-scores, with each largest loading positive."""
    n, means, scatter = moments
    std_devs = np.sqrt(scatter.diagonal() / n)
    divisors = np.where(std_devs > 0, std_devs, 1.0)
    variances, eigenvectors = np.linalg.eigh(scatter / n / np.outer(divisors, divisors))
    n_retained = min(n_components, n, len(means))
    components = eigenvectors.T[::-1][:n_retained]
    variances = variances[::-1][:n_retained].clip(0)
    magnitudes = np.abs(components)
    max_idx = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - LOADING_TIE_TOLERANCE
    ).argmax(axis=1)
    signs = np.sign(components[np.arange(n_retained), max_idx])
    return Projection(means, std_devs, components * signs[:, None], variances)


def project_block(vectors: np.ndarray, projection: Projection) -> np.ndarray:
    """Compute component scores, summing in a fixed order so equal vectors get identical scores."""
    z_scores = (vectors - projection.means) / projection.divisors
    return sum(
        np.outer(loadings, z)
        for loadings, z in zip(projection.components.T, z_scores.T)
    ).T
