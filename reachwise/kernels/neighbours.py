"""Exact range sums and nearest neighbour search between two blocks of points.

Both prune *leaves* (small chunks of consecutive points) by bounding box before comparing individual
points. Results do not depend on point order, but :func:`spatial_order` gives tighter boxes. Box
bounds use the same floating-point operations as distances, so they need no tolerance.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
# Maximum number of distances computed at once, chosen to fit in the CPU cache.
_MATRIX_CELLS = 32_768


def _norm(diffs: Iterable[np.ndarray]) -> np.ndarray:
    total = None
    with np.errstate(over="ignore"):
        for diff in diffs:
            diff *= diff
            total = diff if total is None else np.add(total, diff, out=total)
    return np.sqrt(total, out=total)


def distances_from(axes: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Return the distance from each point to ``position``."""
    return _norm(axis - value for axis, value in zip(axes, position, strict=True))


def distance_matrix(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the pairwise distances between two small blocks of points."""
    return _norm(
        row[:, None] - column for row, column in zip(rows, columns, strict=True)
    )


def min_box_distance(
    lows: np.ndarray, highs: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Return the minimum distance from each bounding box to the query box ``(low, high)``."""
    bounds = zip(lows, highs, low, high, strict=True)
    return _norm(np.maximum(np.maximum(a - d, c - b), 0.0) for a, b, c, d in bounds)


def max_box_distance(
    lows: np.ndarray, highs: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Return the maximum distance from each bounding box to the query box ``(low, high)``."""
    bounds = zip(lows, highs, low, high, strict=True)
    return _norm(np.maximum(b - c, d - a) for a, b, c, d in bounds)


def pad_for_rounding(distance: float) -> float:
    """Pad a triangle inequality bound to allow for floating-point rounding error."""
    return distance * (1 + 1e-9) + 1e-150


def spatial_order(axes: np.ndarray, run: int = LEAF_SIZE) -> np.ndarray:
    """Return indices that order points into spatially compact chunks of ``run`` points.

    Splitting near the midpoint rather than the median separates outliers from dense regions early.
    """
    order = np.arange(axes.shape[1])
    stack = [(0, axes.shape[1])]
    while stack:
        start, stop = stack.pop()
        if (size := stop - start) > run:
            box_axes = axes.take(order[start:stop], axis=1)
            low = box_axes.min(axis=1) / 2
            high = box_axes.max(axis=1) / 2
            widest = (high - low).argmax()
            num_below = (
                np.count_nonzero(box_axes[widest] < low[widest] + high[widest])
                or size // 2
            )
            split = run * min(max(round(num_below / run), 1), (size - 1) // run)
            order[start:stop] = order[start:stop][box_axes[widest].argpartition(split)]
            stack += [(start, start + split), (start + split, stop)]
    return order


def point_chunk_size(num_points: int, num_centers: int) -> int:
    """Return a chunk size whose points span about the same space as one leaf of centers."""
    return LEAF_SIZE * min(max(num_points // max(num_centers, 1), 1), 8)


def _bounding_boxes(
    axes: np.ndarray, run: int = LEAF_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, axes.shape[1], run)
    return np.minimum.reduceat(axes, starts, axis=1), np.maximum.reduceat(
        axes, starts, axis=1
    )


def _iter_leaves(
    axes: np.ndarray, run: int = LEAF_SIZE
) -> Iterable[tuple[slice, np.ndarray, np.ndarray]]:
    lows, highs = _bounding_boxes(axes, run)
    return zip(_runs(axes.shape[1], run), lows.T, highs.T)


def _runs(size: int, step: int) -> Iterable[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


def _leaf_row_indices(leaves: np.ndarray, size: int) -> np.ndarray:
    indices = (leaves[:, None] * LEAF_SIZE + np.arange(LEAF_SIZE)).ravel()
    return indices[indices < size]


def ball_sums(
    centers: np.ndarray, axes: np.ndarray, weights: np.ndarray, radius: float
):
    """Sum the ``weights`` (one value or one row per point) within ``radius`` of each center."""
    if centers.shape[1] * axes.shape[1] <= _MATRIX_CELLS:
        return (distance_matrix(centers, axes) <= radius) @ weights
    lows, highs = _bounding_boxes(axes)
    leaf_sums = np.add.reduceat(weights, np.arange(0, len(weights), LEAF_SIZE))
    sums = np.zeros((centers.shape[1], *weights.shape[1:]), weights.dtype)
    for rows, *box in _iter_leaves(centers):
        leaves = np.flatnonzero(min_box_distance(lows, highs, *box) <= radius)
        if not len(leaves):
            continue
        inside = (
            max_box_distance(
                lows.take(leaves, axis=1), highs.take(leaves, axis=1), *box
            )
            <= radius
        )
        sums[rows] = leaf_sums[leaves[inside]].sum(axis=0)
        boundary = _leaf_row_indices(leaves[~inside], len(weights))
        if len(boundary) > 4 * LEAF_SIZE:
            coords = axes.take(boundary, axis=1)
            inside = max_box_distance(coords, coords, *box) <= radius
            sums[rows] += weights[boundary[inside]].sum(axis=0)
            boundary = boundary[
                ~inside & (min_box_distance(coords, coords, *box) <= radius)
            ]
        for chunk in _runs(len(boundary), _MATRIX_CELLS // LEAF_SIZE):
            distances = distance_matrix(
                centers[:, rows], axes.take(boundary[chunk], axis=1)
            )
            sums[rows] += (distances <= radius) @ weights[boundary[chunk]]
    return sums


class Nearest(NamedTuple):
    """Per-point search state: the nearest center so far and the two smallest center distances."""

    center_id: np.ndarray
    distance: np.ndarray
    runner_up: np.ndarray | None

    @classmethod
    def unknown(cls, size: int, runner_up: bool) -> "Nearest":
        """Return the initial state, with no center assigned and infinite distances."""
        sentinel_ids = np.full(size, np.iinfo(np.int64).max)
        return cls(
            sentinel_ids,
            np.full(size, np.inf),
            np.full(size, np.inf) if runner_up else None,
        )

    def columns(self) -> dict[str, np.ndarray]:
        """Return the result arrays by column name, omitting ``runner_up`` if not requested."""
        return {
            name: values
            for name, values in self._asdict().items()
            if values is not None
        }

    def _meet(self, rows: slice, distances: np.ndarray, ids: np.ndarray) -> None:
        """Update the state from a distance matrix with one row per center, sorted by center id."""
        best = distances.argmin(axis=0)
        min_indices = (best, np.arange(len(best)))
        new_id = ids[best]
        new_dist = distances[min_indices]
        old_dist = self.distance[rows]
        if self.runner_up is not None:
            distances[min_indices] = np.maximum(new_dist, old_dist)
            self.runner_up[rows] = np.minimum(
                self.runner_up[rows], distances.min(axis=0)
            )
        improves = (new_dist < old_dist) | (
            (new_dist == old_dist) & (new_id < self.center_id[rows])
        )
        np.copyto(self.center_id[rows], new_id, where=improves)
        np.minimum(new_dist, old_dist, out=old_dist)

    def scan(self, axes: np.ndarray, centers: np.ndarray, ids: np.ndarray) -> None:
        """Run a brute-force search over a small set of centers. Points may be in any order."""
        centers = centers.take(np.argsort(ids), axis=1)
        ids = np.sort(ids)
        for rows in _runs(axes.shape[1], _MATRIX_CELLS // len(ids) + 1):
            self._meet(rows, distance_matrix(centers, axes[:, rows]), ids)

    def search(
        self,
        axes: np.ndarray,
        centers: np.ndarray,
        ids: np.ndarray,
        run: int = LEAF_SIZE,
    ):
        """For each chunk of points, search the closest center leaves, then any not yet pruned."""
        lows, highs = _bounding_boxes(centers)
        bound = self.distance if self.runner_up is None else self.runner_up
        for rows, *box in _iter_leaves(axes, run):
            box_dists = min_box_distance(lows, highs, *box)
            is_closest = box_dists == box_dists.min()
            for mask in (is_closest, ~is_closest):
                indices = _leaf_row_indices(
                    np.flatnonzero(mask & (box_dists <= bound[rows].max())), len(ids)
                )
                indices = indices[np.argsort(ids[indices])]
                for chunk in _runs(len(indices), _MATRIX_CELLS // run):
                    distances = distance_matrix(
                        axes[:, rows], centers.take(indices[chunk], axis=1)
                    )
                    self._meet(rows, distances.T, ids[indices[chunk]])
