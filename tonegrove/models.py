"""Fitted models. Their size depends on vector width and cluster count, not on data volume."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class MinMaxScalerParams:
    """Per-dimension minimum and maximum. Both are empty if fitted on an empty dataset."""

    lo: np.ndarray
    hi: np.ndarray

    @property
    def saw_differences(self) -> bool:
        """Whether the scaler was fitted on at least two distinct vectors."""
        return bool((self.lo < self.hi).any())


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """A scaler and the cluster centers in scaled space, indexed by cluster id."""

    scaler: MinMaxScalerParams
    centers: np.ndarray
    name: str = "serving"


@dataclass(frozen=True, eq=False)
class Projection:
    """Z-score standardization followed by PCA, with one unit-length component per row.

    `deviations` are population standard deviations (0 for a constant dimension). `variances` are
    the population variances of the component scores.
    """

    means: np.ndarray
    deviations: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def divisors(self) -> np.ndarray:
        """The scaling divisor of each dimension: its standard deviation, or 1 if it is constant."""
        return np.where(self.deviations > 0, self.deviations, 1.0)

    @property
    def total_variance(self) -> int:
        """The total variance of the z-scores, equal to the number of non-constant dimensions."""
        return int(np.count_nonzero(self.deviations))
