"""Radius and nearest-neighbour search within a single task.

Queries and candidate points are arrays with one row per axis. Queries are bisected recursively
until there are few enough pairs to brute-force. Each half prunes the candidates using its bounding
box.
"""

from __future__ import annotations

import numpy as np

# Maximum number of pairwise distances computed at once. A single query point may exceed it.
MAX_BRUTE_FORCE_PAIRS = 2**14


def sum_weights_within_radius(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Return the total weight of the points within ``radius`` (inclusive) of each query point."""
    min_dist, max_dist = _compute_distance_bounds(queries, points)
    totals = np.full(queries.shape[1], weights[max_dist <= radius].sum())
    is_candidate = (min_dist <= radius) & (max_dist > radius)
    points = points[:, is_candidate]
    weights = weights[is_candidate]
    if _should_brute_force(queries, points):
        return totals + (_pairwise_distances(queries, points) <= radius) @ weights
    for indices in _split_on_widest_axis(queries):
        totals[indices] += sum_weights_within_radius(
            queries[:, indices], points, weights, radius
        )
    return totals


def find_two_nearest_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each query point's nearest and second-nearest distances as a ``(2, n)`` array.

    The second row is infinity if there is only one candidate point.
    """
    distances = np.full((2, queries.shape[1]), np.inf)
    if points.shape[1] == 1:
        distances[0] = _euclidean_norm(queries - points)
        return distances
    min_dist, max_dist = _compute_distance_bounds(queries, points)
    points = points[:, min_dist <= np.partition(max_dist, 1)[1]]
    if _should_brute_force(queries, points):
        return np.partition(_pairwise_distances(queries, points), 1)[:, :2].T
    for indices in _split_on_widest_axis(queries):
        distances[:, indices] = find_two_nearest_distances(queries[:, indices], points)
    return distances


def _compute_distance_bounds(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's minimum and maximum distance to the bounding box of ``queries``."""
    above_min = points - queries.min(axis=1, keepdims=True)
    below_max = queries.max(axis=1, keepdims=True) - points
    return _euclidean_norm(
        np.minimum(above_min, below_max).clip(max=0)
    ), _euclidean_norm(np.maximum(above_min, below_max))


def _should_brute_force(queries: np.ndarray, points: np.ndarray) -> bool:
    return (
        queries.shape[1] == 1
        or queries.shape[1] * points.shape[1] <= MAX_BRUTE_FORCE_PAIRS
    )


def _split_on_widest_axis(queries: np.ndarray) -> list[np.ndarray]:
    return np.array_split(queries[np.ptp(queries, axis=1).argmax()].argsort(), 2)


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _euclidean_norm(
        [
            query_coords[:, None] - point_coords
            for query_coords, point_coords in zip(queries, points)
        ]
    )


def _euclidean_norm(offsets: np.ndarray | list[np.ndarray]) -> np.ndarray:
    return np.sqrt(sum(offset * offset for offset in offsets))
