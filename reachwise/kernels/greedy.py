"""Greedy cover algorithm of Charikar, Khuller, Mount and Narasimhan (2001) for a single block.

Each iteration selects the point with the most uncovered weight within its *ball* radius, then
covers all points within its larger *reach* radius. The algorithm stops after k centers or when no
uncovered weight remains. Covered points remain eligible as centers, both radii are inclusive, ties
are broken by input order, and weights always stay aligned with their points.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reachwise.kernels.blocks import get_axes, get_weights
from reachwise.kernels.cells import is_cover_infeasible, finest_cells
from reachwise.kernels.neighbours import (
    Nearest,
    ball_sums,
    distances_from,
    pad_for_rounding,
    spatial_order,
)

# Cell limit for the grid summary. More cells prune more infeasible radii without changing results.
SUMMARY_CELLS = 1024


class CenterChoice(NamedTuple):
    """A selected center's input order, score, and the weight still uncovered after selection."""

    order: int
    ball_weight: int
    uncovered_weight: int


class BlockProblem:
    """A search problem small enough to solve within a single task, such as a coreset."""

    covers_at_once = 1

    def __init__(self, block: pa.Table, order: str):
        axes = get_axes(block)
        sort_indices = spatial_order(axes)
        self.axes = axes.take(sort_indices, axis=1)
        self.weights = get_weights(block)[sort_indices]
        self.orders = block[order].to_numpy()[sort_indices]
        self.num_points, self.total_weight = block.num_rows, int(self.weights.sum())

    def closest_pair(self, count: int, distinct: bool) -> float:
        """Return the minimum pairwise distance among the first ``count`` points in input order.

        If ``distinct`` is true, deduplicate by coordinates first. Return 0 for fewer than two
        points.
        """
        indices = np.argsort(self.orders)
        if distinct:
            _, unique_indices = np.unique(
                self.axes[:, indices] + 0.0, axis=1, return_index=True
            )
            indices = indices[np.sort(unique_indices)]
        indices = np.sort(indices[:count])
        if len(indices) < 2:
            return 0.0
        nearest = Nearest.unknown(len(indices), runner_up=True)
        points = self.axes.take(indices, axis=1)
        nearest.search(points, points, indices)
        return float(nearest.runner_up.min())

    @cached_property
    def _outline(self) -> tuple[np.ndarray, np.ndarray, int]:
        first_indices, weights, level = finest_cells(
            self.axes, self.weights, SUMMARY_CELLS
        )
        return self.axes[:, first_indices], weights, level

    def is_hopeless(self, k: int, z: int, reach: float) -> bool:
        """Return whether the grid summary proves that ``reach`` is infeasible.

        Always return False for small blocks, where computing the cover directly is cheaper.
        """
        return self.num_points > SUMMARY_CELLS and is_cover_infeasible(
            *self._outline, k, z, reach
        )

    def cover(self, k: int, ball: float, reach: float) -> list[CenterChoice]:
        """Select centers greedily, recomputing only the scores affected by the previous center."""
        axes = self.axes
        uncovered_weights = self.weights.copy()
        remaining_weight = self.total_weight
        scores = np.zeros_like(uncovered_weights)
        is_stale = np.ones(self.num_points, bool)
        centers = []
        while len(centers) < k and remaining_weight > 0:
            is_uncovered = uncovered_weights > 0
            scores[is_stale] = ball_sums(
                axes.compress(is_stale, axis=1),
                axes.compress(is_uncovered, axis=1),
                uncovered_weights[is_uncovered],
                ball,
            )
            tied_indices = np.flatnonzero(scores == scores.max())
            best_index = tied_indices[self.orders[tied_indices].argmin()]
            distances = distances_from(axes, axes[:, best_index])
            uncovered_weights[distances <= reach] = 0
            remaining_weight = int(uncovered_weights.sum())
            centers.append(
                CenterChoice(
                    int(self.orders[best_index]),
                    int(scores[best_index]),
                    remaining_weight,
                )
            )
            is_stale = (distances <= pad_for_rounding(ball + reach)) & (scores > 0)
        return centers

    def covers(
        self, k: int, radii: Sequence[tuple[float, float]]
    ) -> list[list[CenterChoice]]:
        """Compute a cover for each ``(ball, reach)`` pair sequentially."""
        return [self.cover(k, *radius_pair) for radius_pair in radii]
