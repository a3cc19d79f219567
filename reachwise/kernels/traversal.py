"""Farthest-first traversal of one block of points (Gonzalez, 1985)."""

import math
from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from reachwise.kernels.blocks import (
    get_axes,
    batch_axes,
    group_row_indices,
    sorted_group_row_indices,
    take_from_batches,
    get_weights,
    with_columns,
)
from reachwise.kernels.neighbours import distances_from

_PRUNING_ROWS = 8192
# Number of points compared with a new center at a time. Bounds the working memory of each step.
_CHUNK_ROWS = 32_768


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    starts = range(0, values.shape[-1], _CHUNK_ROWS)
    return [values[..., start : start + _CHUNK_ROWS] for start in starts]


def _gather_axes(axes: np.ndarray, rows: np.ndarray) -> Sequence[np.ndarray]:
    """Gather the coordinates of the given rows, following the array's memory layout."""
    if axes.flags.f_contiguous:
        return axes.T.take(rows, axis=0).T
    return [axis.take(rows) for axis in axes]


class Traversal:
    """Select centers from a block of points and track each point's nearest center.

    Selection ties go to the earlier point, and assignment ties go to the earlier center.

    Args:
        parts: The coordinate axes of the points, as one or more arrays. They are not copied.
        order: All point indices in tie-breaking order, if it differs from the storage order.

    Attributes:
        picks: The point index of each selected center.
        pick_distances: Each center's distance to the nearest earlier one; infinite for the first.
        gaps: Each point's distance to its nearest center.
        owners: The rank of each point's nearest center.
    """

    def __init__(self, *parts: np.ndarray, order: np.ndarray | None = None):
        self._runs = [chunk for part in parts for chunk in _split_into_chunks(part)]
        self._starts = [0, *accumulate(chunk.shape[1] for chunk in self._runs)]
        self._order = np.arange(self._starts[-1]) if order is None else order
        self.picks: list[int] = []
        self.pick_distances: list[float] = []
        self.gaps = np.full(len(self._order), np.inf)
        self.owners = np.zeros(len(self._order), np.int32)
        self._positions: list[np.ndarray] = []

    def attract(self, center: np.ndarray) -> None:
        """Add ``center`` and reassign the points closer to it than to their current center."""
        prune_radii = None
        if self._positions and len(self.gaps) > _PRUNING_ROWS:
            # Triangle inequality: a point can be reassigned only if its distance to its current
            # center is at least half the distance between that center and the new one.
            center_dists = np.minimum(
                distances_from(np.array(self._positions).T, center), 1e150
            )
            prune_radii = 0.499 * center_dists - 1e-150
        for axes, (start, stop) in zip(self._runs, pairwise(self._starts)):
            min_distances = self.gaps[start:stop]
            assignments = self.owners[start:stop]
            if prune_radii is None:
                rows = np.arange(len(min_distances))
                distances = distances_from(axes, center)
            else:
                rows = np.flatnonzero(min_distances >= prune_radii.take(assignments))
                distances = distances_from(_gather_axes(axes, rows), center)
            is_closer = distances < min_distances[rows]
            min_distances[rows[is_closer]] = distances[is_closer]
            assignments[rows[is_closer]] = len(self._positions)
        self._positions.append(center)

    def pick(self, index: int) -> None:
        """Select the point at ``index`` as the next center."""
        self.pick_distances.append(self.gaps[index])
        chunk_index = bisect(self._starts, index) - 1
        self.attract(self._runs[chunk_index][:, index - self._starts[chunk_index]])
        self.picks.append(index)

    def extend(self, num_centers: int, beyond: float = 0.0) -> "Traversal":
        """Select farthest points up to ``num_centers``, or until all are within ``beyond``."""
        while len(self.picks) < num_centers:
            farthest = int(self.gaps.argmax())
            if self.picks and self.gaps[farthest] <= beyond:
                break
            if np.count_nonzero(is_tied := self.gaps == self.gaps[farthest]) > 1:
                farthest = int(self._order[is_tied[self._order].argmax()])
            self.pick(farthest)
        return self

    def fold(self, reducer: np.ufunc, *factors: np.ndarray) -> np.ndarray:
        """Aggregate the product of the non-negative ``factors`` per center, in point order."""
        result = np.zeros(len(self._positions), np.result_type(*factors))
        for rows in _split_into_chunks(self._order):
            reducer.at(
                result, self.owners[rows], math.prod(values[rows] for values in factors)
            )
        return result

    def loads(self, weights: np.ndarray, size: int) -> dict[str, np.ndarray]:
        """Return per-cluster statistics as the columns of a coreset with ``size`` centers."""
        return {
            "size": np.full(len(self._positions), size, np.int32),
            "center_rank": np.arange(len(self._positions), dtype=np.int32),
            "weight": self.fold(np.add, weights),
            "reach": self.fold(np.maximum, self.gaps),
            "distance_sum": self.fold(np.add, self.gaps, weights),
        }


def _iter_traversals(
    block: pa.Table, groups: Sequence[np.ndarray]
) -> Iterator[tuple[Traversal, Sequence[int], np.ndarray]]:
    """Yield a new traversal for each group, with the row indices and weights of its points.

    A single group is read in place. Multiple groups are gathered into one copy of the axes.
    """
    if len(groups) == 1:
        ones = np.broadcast_to(np.int64(1), block.num_rows)
        weights = get_weights(block) if "weight" in block.column_names else ones
        yield Traversal(*batch_axes(block), order=groups[0]), range(
            block.num_rows
        ), weights
        return
    axes = get_axes(block)
    weights = get_weights(block)
    stop = 0
    for values in (*axes, weights):
        np.concatenate([values[rows] for rows in groups], out=values)
    for rows in groups:
        start, stop = stop, stop + len(rows)
        yield Traversal(axes[:, start:stop]), rows, weights[start:stop]


def _traverse_groups(
    block: pa.Table, groups: Sequence[np.ndarray], sizes: Sequence[int]
) -> Iterator[dict]:
    """Yield the center row indices and cluster statistics for each group and coreset size."""
    for traversal, rows, weights in _iter_traversals(block, groups):
        for size in sizes:
            center_rows = [rows[index] for index in traversal.extend(size).picks]
            centers = {
                "row": center_rows,
                "pick_distance": traversal.pick_distances.copy(),
            }
            yield centers | traversal.loads(weights, size)


def picks_of(
    block: pa.Table,
    sizes: Sequence[int],
    by: Sequence[str] = (),
    order: str | None = None,
) -> pa.Table:
    """Return each group's farthest-first centers for each of the ascending ``sizes``.

    Ties are broken by the ``order`` column if given, and otherwise by row order.
    """
    groups = (
        sorted_group_row_indices(block, by, order)
        if order
        else group_row_indices(block, by)
    )
    parts = list(_traverse_groups(block, groups, sizes))
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    columns["pick_distance"] = pa.array(
        columns["pick_distance"], mask=columns["center_rank"] == 0
    )
    return with_columns(take_from_batches(block, columns.pop("row")), **columns)
