"""Aggregation of weighted points into grid cells whose side length is a power of two.

These grids are nested, so per-block summaries can be merged in any order without adding error.
"""

import numpy as np
import pyarrow as pa

from reachwise.kernels.neighbours import min_box_distance, pad_for_rounding

# Cells have side length 2**level. Each cell at the finest level contains a single position, and
# the coarsest grid has a single cell.
FINEST_LEVEL = -1074
COARSEST_LEVEL = 1024


def _cell_corners(axes: np.ndarray, level: int) -> np.ndarray:
    if level == COARSEST_LEVEL:
        return np.zeros_like(axes)
    with np.errstate(over="ignore"):
        cell_indices = np.floor(np.ldexp(axes, -level))
        # A tiny negative coordinate can underflow to zero when scaled.
        cell_indices[(cell_indices == 0) & (axes < 0)] = -1
        # Adding zero normalizes -0.0 to 0.0.
        return (
            np.where(np.isfinite(cell_indices), np.ldexp(cell_indices, level), axes)
            + 0.0
        )


def _merge_by_cell(axes: np.ndarray, rows: np.ndarray, weights: np.ndarray, level: int):
    keys = {
        str(axis): corner
        for axis, corner in enumerate(_cell_corners(axes[:, rows], level))
    }
    table = pa.table({**keys, "row": rows, "weight": weights})
    groups = table.group_by(list(keys), use_threads=False)
    merged = groups.aggregate([("row", "min"), ("weight", "sum")])
    return merged["row_min"].to_numpy(), merged["weight_sum"].to_numpy()


def finest_cells(
    axes: np.ndarray, weights: np.ndarray, max_cells: int, level: int = FINEST_LEVEL
) -> tuple[np.ndarray, np.ndarray, int]:
    """Binary search from ``level`` up for the finest grid with at most ``max_cells`` occupied.

    Returns:
        The index of each cell's first point, each cell's total weight, and the grid level.
    """
    fine_cells = _merge_by_cell(axes, np.arange(len(weights)), weights, level)
    if len(fine_cells[0]) <= max_cells:
        return *fine_cells, level
    upper_level = COARSEST_LEVEL
    while upper_level - level > 1:
        mid_level = (level + upper_level) // 2
        merged = _merge_by_cell(axes, *fine_cells, mid_level)
        if len(merged[0]) <= max_cells:
            upper_level = mid_level
        else:
            level, fine_cells = mid_level, merged
    return *_merge_by_cell(axes, *fine_cells, upper_level), upper_level


def is_cover_infeasible(
    axes: np.ndarray, weights: np.ndarray, level: int, k: int, z: int, radius: float
) -> bool:
    """Return true only if any k balls of this ``radius`` must leave more than weight z uncovered.

    The check greedily selects cells so far apart that a ball can intersect at most one of them.
    """
    if level == COARSEST_LEVEL:
        return False
    lows = _cell_corners(axes, level)
    highs = lows + np.ldexp(1.0, level)
    remaining = weights.copy()
    num_selected = 0
    uncovered_weight = 0
    while uncovered_weight <= z and remaining.any():
        cell = remaining.argmax()
        num_selected += 1
        uncovered_weight += int(remaining[cell]) if num_selected > k else 0
        remaining[
            ~(
                min_box_distance(lows, highs, lows[:, cell], highs[:, cell])
                > pad_for_rounding(2 * radius)
            )
        ] = 0
    return uncovered_weight > z
