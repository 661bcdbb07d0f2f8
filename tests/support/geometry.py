"""A slow but simple reference implementation of the geometric median, using grid search."""

from __future__ import annotations

import numpy as np

from assaylake.operators.geometric_median import ABSOLUTE_MARGIN, RELATIVE_MARGIN

_GRID = np.stack(
    np.meshgrid(np.linspace(-1, 1, 9), np.linspace(-1, 1, 9)), axis=-1
).reshape(-1, 2)


def assert_near_geometric_median(
    centre: tuple[float, float], points: np.ndarray
) -> None:
    """Assert that the mean distance to `centre` is within tolerance of a coarse-to-fine grid search minimum."""
    best, radius = points.mean(axis=0), 360.0
    while radius > 1e-7:
        candidates = best + radius * _GRID
        best = candidates[_compute_mean_distances(candidates, points).argmin()]
        radius = radius * 0.7
    actual_distance, min_distance = _compute_mean_distances(
        np.array([centre, best]), points
    )
    assert actual_distance <= min_distance * (1 + RELATIVE_MARGIN) + ABSOLUTE_MARGIN


def _compute_mean_distances(candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(candidates[:, None] - points[None], axis=2).mean(axis=1)
