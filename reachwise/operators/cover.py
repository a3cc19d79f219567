"""Distributed greedy cover for DataFrames of any size.

Selects exactly the same centers as :mod:`reachwise.kernels.greedy`. Each pass scores all points
with a tile join against the uncovered points and collects only the best point per grid cell.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reachwise.functions.geometry import grid_cell_index
from reachwise.kernels.blocks import get_axes, with_columns
from reachwise.kernels.cells import is_cover_infeasible
from reachwise.kernels.greedy import SUMMARY_CELLS, BlockProblem, CenterChoice
from reachwise.kernels.neighbours import (
    distances_from,
    max_box_distance,
    min_box_distance,
    pad_for_rounding,
)
from reachwise.operators.nearest import nearest_center
from reachwise.operators.ranking import top_n_per_group
from reachwise.operators.summaries import build_grid_summary
from reachwise.operators.tiles import Tiles, range_sums, tile_points
from reachwise.points import axis_names, merge_duplicate_points, get_dimension
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits, task_count

# Number of top-scoring cells searched for centers per pass; the rest are deferred to a later pass.
_MAX_CANDIDATE_CELLS = 2048
_BUSY_ROWS_PER_CORE = 50_000


class _CellCandidate(NamedTuple):
    """A cell's best point and the bounding box of its positive-score points. Sorts best first."""

    negated_score: int
    order: int
    position: tuple[float, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]


class DistributedProblem:
    """A radius search problem backed by a DataFrame, with duplicate positions merged."""

    def __init__(self, points: DataFrame, order: str):
        self.points = points.select(col(order).alias("point_id"), "coords", "weight")
        self.dimension = get_dimension(points)
        with_copies = self.points.withColumn("copies", lit(1))
        self.positions = checkpoint(
            merge_duplicate_points(with_copies, measures=["weight", "copies"])
        )
        totals = self.positions.agg(
            F.count("*"), F.sum("copies"), F.sum("weight")
        ).first()
        self.num_positions, self.num_points, self.total_weight = totals
        # With too few points to saturate the cluster, Spark overhead dominates a cover's runtime.
        spark = points.sparkSession
        has_spare_cores = self.num_positions < _BUSY_ROWS_PER_CORE * task_count(spark)
        self.covers_at_once = 4 if has_spare_cores else 1

    def closest_pair(self, count: int, distinct: bool) -> float:
        """Return the minimum pairwise distance among the first ``count`` points.

        Uses distinct positions if ``distinct`` is set. Returns 0 if there are fewer than two.
        """
        if min(count, self.num_positions if distinct else self.num_points) < 2:
            return 0.0
        source = self.positions if distinct else self.points
        first_points = top_n_per_group(source, count, "point_id")
        if count <= get_limits(first_points.sparkSession, self.dimension).solver_rows:
            return BlockProblem(first_points.toArrow(), "point_id").closest_pair(
                count, distinct
            )
        centers = first_points.withColumnRenamed("point_id", "center_id")
        return (
            nearest_center(first_points, centers, runner_up=True)
            .agg(F.min("runner_up"))
            .first()[0]
        )

    @cached_property
    def _outline(self) -> tuple[np.ndarray, np.ndarray, int]:
        cells = build_grid_summary(self.positions, SUMMARY_CELLS).toArrow()
        return get_axes(cells), cells["weight"].to_numpy(), cells["level"][0].as_py()

    def is_hopeless(self, k: int, z: int, cover_radius: float) -> bool:
        """Return whether the grid summary proves ``cover_radius`` infeasible.

        The summary is built in one pass and reused for every radius guess.
        """
        return is_cover_infeasible(*self._outline, k, z, cover_radius)

    @cached_property
    def _tiles(self) -> Tiles:
        return tile_points(
            self.positions, self.num_positions, self.dimension, ["weight"]
        )

    def cover(
        self, k: int, ball_radius: float, cover_radius: float
    ) -> list[CenterChoice]:
        """Select several centers per pass, matching the result of sequential greedy selection.

        A center only affects scores within ``ball_radius + cover_radius`` of it. A point that
        outranks all others within that distance is therefore eventually selected with its current
        score, regardless of other selections, and those scores determine the selection order.
        """
        uncovered, centers = self._tiles, []
        while candidates := self._leaders(
            range_sums(self._tiles, uncovered, ball_radius), ball_radius
        ):
            new_centers, remaining_bound = _select_local_maxima(
                candidates, k, ball_radius, cover_radius
            )
            centers = sorted(centers + new_centers)
            if remaining_bound is None or (
                len(centers) >= k and centers[k - 1] <= remaining_bound
            ):
                break
            uncovered = _filter_uncovered(uncovered, new_centers, cover_radius)
        return self._account(centers[:k], cover_radius)

    def covers(
        self, k: int, radii: Sequence[tuple[float, float]]
    ) -> list[list[CenterChoice]]:
        """Compute a cover for each pair of radii, running their Spark jobs concurrently."""
        # Access the cached tiles here so they are built once, before the worker threads start.
        spark = self._tiles.rows.sparkSession
        with ThreadPoolExecutor(len(radii)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(self.cover), k, *pair)
                for pair in radii
            ]
            return [future.result() for future in futures]

    def _leaders(self, scores: DataFrame, ball_radius: float) -> list[_CellCandidate]:
        axis_cols = axis_names(self.dimension)
        cell_size = min(max(ball_radius / 2, 1e-300), 1e300)
        sort_key = struct(-col("weight"), "point_id", *axis_cols)
        cells = (
            scores.where(col("weight") > 0)
            .groupBy(*(grid_cell_index(col(name), cell_size) for name in axis_cols))
            .agg(
                F.min(sort_key).alias("best"),
                struct(*map(F.min, axis_cols)).alias("low"),
                struct(*map(F.max, axis_cols)).alias("high"),
            )
            .select("best", "low", "high")
        )
        rows = cells.orderBy("best").take(_MAX_CANDIDATE_CELLS)
        return [
            _CellCandidate(*best[:2], best[2:], tuple(low), tuple(high))
            for best, low, high in rows
        ]

    def _account(
        self, centers: list[_CellCandidate], cover_radius: float
    ) -> list[CenterChoice]:
        """Compute the weight still uncovered after each center, in a single pass."""

        def sum_weight_by_center(block: pa.Table) -> list[pa.RecordBatch]:
            assigned = with_columns(
                block, turn=_first_covering_center(block, centers, cover_radius)
            )
            return assigned.group_by("turn").aggregate([("weight", "sum")]).to_batches()

        partial_sums = self._tiles.flat_map(
            sum_weight_by_center, "turn bigint, weight_sum bigint"
        )
        weight_by_rank = dict(partial_sums.groupBy("turn").sum("weight_sum").collect())
        uncovered_weight, choices = self.total_weight, []
        for rank, center in enumerate(centers):
            uncovered_weight -= weight_by_rank.get(rank, 0)
            choices.append(
                CenterChoice(center.order, -center.negated_score, uncovered_weight)
            )
        return choices


def _select_local_maxima(
    candidates: list[_CellCandidate], k: int, ball_radius: float, cover_radius: float
) -> tuple[list[_CellCandidate], _CellCandidate | None]:
    """Return up to k candidates that are local maxima, and a bound on all remaining scores."""
    lows, highs = np.array(
        [(candidate.low, candidate.high) for candidate in candidates]
    ).transpose(1, 2, 0)
    selected = []
    exhausted = np.zeros(len(candidates), bool)
    remaining_bound = None
    for i, candidate in enumerate(candidates):
        if exhausted[i]:
            continue
        point_box = (candidate.position, candidate.position)
        conflicts = min_box_distance(
            lows[:, :i], highs[:, :i], *point_box
        ) <= pad_for_rounding(ball_radius + cover_radius)
        if len(selected) == k or conflicts.any():
            remaining_bound = remaining_bound or candidate
        else:
            selected.append(candidate)
            exhausted |= (
                pad_for_rounding(
                    max_box_distance(lows, highs, *point_box) + ball_radius
                )
                <= cover_radius
            )
            if not exhausted[i] and candidate.low != candidate.high:
                remaining_bound = remaining_bound or candidate
    if len(candidates) == _MAX_CANDIDATE_CELLS:
        remaining_bound = remaining_bound or candidates[-1]
    return selected, remaining_bound


def _first_covering_center(
    block: pa.Table, centers: list[_CellCandidate], cover_radius: float
) -> np.ndarray:
    """Return the index of the first center that covers each point, or -1 if none does."""
    axes = get_axes(block)
    center_ranks = np.full(block.num_rows, -1)
    for rank, center in reversed(list(enumerate(centers))):
        center_ranks[distances_from(axes, center.position) <= cover_radius] = rank
    return center_ranks


def _filter_uncovered(
    tiles: Tiles, centers: list[_CellCandidate], cover_radius: float
) -> Tiles:
    return tiles.where(
        lambda block: _first_covering_center(block, centers, cover_radius) < 0
    )
