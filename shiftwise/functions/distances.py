"""Euclidean distances between two bounded sets of rows, computed inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Chunk sizes for queries and reference points, chosen so that each distance block fits in the CPU cache.
_QUERY_CHUNK, _MEMBER_CHUNK = 128, 768
_DISTANCE_BATCH_VALUES = 1 << 14
# Error bound for squared distances computed by matrix multiplication, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-11
_SENTINEL_DISTANCE = 1e300


def find_nearest_neighbours(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its search radius, breaking ties by lowest id.

    Returns query indices, point indices and distances. A matrix product selects candidate pairs, whose distances
    are then computed directly, so that identical rows have a distance of exactly 0 and tie exactly.
    """
    aug_queries, aug_points, tol = _augment_vectors(queries, points)
    n_groups = 4 * k
    padding = np.zeros((-len(points) % n_groups, aug_points.shape[1]))
    padding[:, -1] = _SENTINEL_DISTANCE
    grouped_points = np.vstack([aug_points, padding]).reshape(
        -1, n_groups, padding.shape[1]
    )

    results = []
    for start in range(0, len(queries), _QUERY_CHUNK):
        rows = slice(start, start + _QUERY_CHUNK)
        query_idx, point_idx = _find_candidate_pairs(
            aug_queries[rows],
            grouped_points,
            radii[rows] ** 2 + tol[rows],
            tol[rows],
            k,
        )
        distances = _compute_pair_distances(
            queries, start + query_idx, points, point_idx
        )
        order = np.lexsort((ids[point_idx], distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < k]
        results.append((start + query_idx[top_k], point_idx[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _compute_pair_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    """Compute the distance for each index pair, in small batches so that wide rows fit in the CPU cache."""
    sq_dists = np.empty(len(query_idx))
    batch_size = max(1, _DISTANCE_BATCH_VALUES // queries.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        sq_dists[batch] = np.square(
            queries[query_idx[batch]] - points[point_idx[batch]]
        ).sum(axis=1)
    return np.sqrt(sq_dists)


def may_have_neighbours(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Prefilter queries in float32; false guarantees that no point lies within the query's search radius."""
    centroid = points.mean(axis=0)
    left, right, tol = _augment_vectors(queries - centroid, points - centroid)
    sq_norms = tol / _ROUNDING_TOLERANCE
    float32_info = np.finfo(np.float32)
    if not sq_norms.max() < float32_info.max / 4:
        return np.ones(len(queries), bool)
    error_bound = (left.shape[1] + 4) * (
        2 * float(float32_info.eps) * sq_norms + float(float32_info.tiny)
    )
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    min_sq_dists = np.full(len(queries), np.inf)
    for start in range(0, len(queries), 2 * _QUERY_CHUNK):
        rows = slice(start, start + 2 * _QUERY_CHUNK)
        for offset in range(0, len(points), _MEMBER_CHUNK):
            min_sq_dists[rows] = np.minimum(
                min_sq_dists[rows],
                (right[offset : offset + _MEMBER_CHUNK] @ left[rows].T).min(axis=0),
            )
    return min_sq_dists <= radii**2 + error_bound


def _augment_vectors(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Augment both matrices so that dot products are squared distances; also return an error bound per row of ``x``."""
    x_sq_norms = np.einsum("ij,ij->i", x, x)
    y_sq_norms = np.einsum("ij,ij->i", y, y)
    tol = _ROUNDING_TOLERANCE * (x_sq_norms + y_sq_norms.max()) + np.finfo(float).tiny
    left = np.column_stack([x, x_sq_norms, np.ones(len(x))])
    right = np.column_stack([-2 * y, np.ones(len(y)), y_sq_norms])
    return left, right, tol


def squared_distances(
    x: np.ndarray, y: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the squared distances to ``y`` and per-row error bounds for consecutive chunks of ``x``."""
    left, right, tol = _augment_vectors(x, y)
    chunk_size = max(16, _QUERY_CHUNK * _MEMBER_CHUNK // len(y))
    for start in range(0, len(x), chunk_size):
        yield left[start : start + chunk_size] @ right.T, tol[
            start : start + chunk_size
        ]


def _find_candidate_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    sq_radii: np.ndarray,
    tol: np.ndarray,
    k: int,
):
    """Return (query, point) indices of the candidates for each query's ``k`` nearest neighbours within ``sq_radii``.

    Expects augmented vectors, with ``points`` assigned round-robin to groups and shaped (row, group, feature).
    The k-th smallest group minimum is an upper bound on the k-th nearest distance, so only groups whose minimum
    is within that bound are rescanned.
    """
    n_groups, n_dims = points.shape[1:]
    group_minima = np.full((len(queries), n_groups), np.inf)
    candidates = []
    step = max(1, _MEMBER_CHUNK // n_groups)
    for start in range(0, len(points), step):
        sq_dists = (
            points[start : start + step].reshape(-1, n_dims) @ queries.T
        ).reshape(-1, n_groups, len(queries))
        chunk_minima = sq_dists.min(axis=0)
        group_minima = np.minimum(group_minima, chunk_minima.T, order="C")
        sq_radii = np.minimum(sq_radii, np.sort(group_minima)[:, k - 1] + tol)
        group, query_idx = np.nonzero(chunk_minima <= sq_radii)
        row, hit = np.nonzero(sq_dists[:, group, query_idx] <= sq_radii[query_idx])
        candidates.append(
            (
                query_idx[hit],
                (start + row) * n_groups + group[hit],
                sq_dists[row, group[hit], query_idx[hit]],
            )
        )
    query_idx, point_idx, sq_dists = map(np.concatenate, zip(*candidates))
    within_radius = (sq_dists <= sq_radii[query_idx]) & (sq_dists < _SENTINEL_DISTANCE)
    return query_idx[within_radius], point_idx[within_radius]
