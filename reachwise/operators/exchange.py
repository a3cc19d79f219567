"""Local search that swaps one center at a time for any other input point.

The objective on a subset of the points, the *witnesses*, is a lower bound on the true objective.
Each pass evaluates every point as a replacement for every center against the witnesses, within the
point's own partition. The swap with the lowest bound is then evaluated on all points, and the
points farthest from their centers are added to the witnesses. The search stops when no swap has a
bound below the current objective, since no swap can then improve it.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, get, lit

from reachwise.errors import InputError
from reachwise.frames import create_local_dataframe, select_schema, spread_out
from reachwise.kernels.blocks import get_axes, blocks_of, with_columns
from reachwise.kernels.local_search import best_exchange
from reachwise.kernels.neighbours import distance_matrix, spatial_order
from reachwise.operators.kcenter import validate_k_and_z
from reachwise.operators.nearest import nearest_center
from reachwise.operators.scoring import farthest_points
from reachwise.points import get_dimension
from reachwise.scratch import cached
from reachwise.settings import get_limits


class Refinement(NamedTuple):
    """Centers found by local search, with the exact initial and final objectives."""

    centers: DataFrame
    initial_objective: float
    objective: float
    num_swaps: int


def swap_centers(points: DataFrame, centers: DataFrame, k: int, z: int) -> Refinement:
    """Swap centers for other input points until no single swap lowers the objective.

    While there are fewer than k centers, a point is added instead. The result is independent of
    partitioning and configured limits. Each pass collects at most k * (z + 1) witnesses.

    Args:
        centers: One to k rows of ``center_rank``, ``point_id`` and ``coords``.
    """
    validate_k_and_z(k, z)
    current = [row.asDict() for row in centers.orderBy("center_rank").collect()]
    schema = select_schema(points, ["point_id", "coords"], "center_rank int")
    witnesses = {}

    def create_centers_df(rows: Sequence[dict]) -> DataFrame:
        ranked = (row | {"center_rank": rank} for rank, row in enumerate(rows))
        return create_local_dataframe(points.sparkSession, ranked, schema)

    def evaluate_centers(rows: Sequence[dict]) -> float:
        assigned = nearest_center(points, create_centers_df(rows), "center_rank")
        if witnesses:
            assigned = assigned.where(
                _may_be_among_farthest(rows, list(witnesses.values()), z)
            )
        farthest = farthest_points(assigned, z, ["center_rank"]).collect()
        if len(farthest) <= z:
            raise InputError(
                f"nothing to refine: there is no center, or at most z = {z} points"
            )
        witnesses.update((point.point_id, point.coords) for point in farthest)
        return sorted(point.distance for point in farthest)[-z - 1]

    with cached(
        spread_out(points.select("point_id", "coords"), points.count())
    ) as points:
        history = [evaluate_centers(current)]
        while True:
            slots = range(len(current)) if len(current) >= k else [len(current)]
            center_subsets = [current[:slot] + current[slot + 1 :] for slot in slots]
            best_swap = _find_best_swap(
                points, center_subsets, list(witnesses.values()), z, history[-1]
            )
            if best_swap is None:
                return Refinement(
                    create_centers_df(current),
                    history[0],
                    history[-1],
                    len(history) - 1,
                )
            proposed = [*center_subsets[best_swap.slot], best_swap.asDict()]
            if (objective := evaluate_centers(proposed)) < history[-1]:
                current, history = proposed, [*history, objective]


def _may_be_among_farthest(centers: Sequence[dict], witnesses: list, z: int) -> Column:
    """Return a filter for points with at most z witnesses in their cluster farther from its center.

    Only these points can be among a center's z + 1 farthest, so the rest need not be sorted.
    """
    center_axes = np.array([center["coords"] for center in centers]).T
    distances = distance_matrix(np.array(witnesses).T, center_axes)
    nearest_ranks = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    distances_by_center = (
        np.sort(min_distances[nearest_ranks == rank]) for rank in range(len(centers))
    )
    thresholds = np.array(
        [dists[-z - 1] if len(dists) > z else 0.0 for dists in distances_by_center]
    )
    return col("distance") >= get(lit(thresholds), col("center_rank"))


def _find_best_swap(
    points: DataFrame,
    center_subsets: Sequence[Sequence[dict]],
    witnesses: list,
    z: int,
    current_objective: float,
) -> Row | None:
    """Return the point and ``slot`` in ``center_subsets`` with the lowest witness objective."""
    spark = points.sparkSession
    dimension = get_dimension(points)
    witness_axes = np.array(witnesses).T
    witness_axes = witness_axes.take(spatial_order(witness_axes), axis=1)
    subset_axes = (
        np.reshape([row["coords"] for row in subset], (-1, dimension)).T
        for subset in center_subsets
    )
    min_distances = np.column_stack(
        [
            distance_matrix(witness_axes, axes).min(1, initial=np.inf)
            for axes in subset_axes
        ]
    )
    witness_broadcast = spark.sparkContext.broadcast((witness_axes, min_distances))
    block_rows = get_limits(spark, dimension).block_rows

    def propose_swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold = current_objective
        for block in blocks_of(batches, block_rows):
            ids = block["point_id"].to_numpy()
            if swap := best_exchange(
                get_axes(block), ids, *witness_broadcast.value, z, threshold
            ):
                # Later blocks only matter if they match or improve on this bound.
                threshold = np.nextafter(swap.bound, np.inf)
                swap_cols = {name: [value] for name, value in swap._asdict().items()}
                yield from with_columns(
                    block.take(swap_cols.pop("row")), **swap_cols
                ).to_batches()

    schema = select_schema(
        points, points.columns, "bound double, missed bigint, slot bigint"
    )
    return (
        points.mapInArrow(propose_swaps, schema)
        .orderBy("bound", "missed", "point_id")
        .first()
    )
