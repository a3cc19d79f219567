"""Range aggregation over the points within a radius of each candidate. The radius is inclusive."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit

from reachwise.errors import InputError, require_at_least
from reachwise.frames import (
    count_total_and_max_partition_rows,
    collect_if_small,
    prepare_lookup_table,
    spread_out,
)
from reachwise.kernels.blocks import get_axes, blocks_of, sum_by_position
from reachwise.kernels.neighbours import ball_sums, spatial_order
from reachwise.operators.grid import (
    GRID_AXES,
    cell_diameter_bound,
    join_within,
    snapped_axes,
)
from reachwise.operators.tiles import range_sums, tile_points
from reachwise.points import (
    as_coords,
    axis_columns,
    axis_names,
    merge_duplicate_points,
    get_dimension,
    with_unit_weight,
)
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits, task_count

# At this many points per candidate, broadcasting candidates is cheaper than shuffling points.
_POINTS_PER_CANDIDATE = 8


def ball_totals(
    candidates: DataFrame,
    points: DataFrame,
    radius: float,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return each candidate's ``point_id`` with exact totals over the points within ``radius``.

    Candidates are broadcast and points are aggregated map-side if the candidates are within the
    broadcast limit and either fit in one tile or are few relative to the points. Otherwise the
    tables are joined tile by tile. Neither plan materializes the in-range pairs.

    Args:
        measures: Mapping from output column name to the per-point integer expression to sum.
    """
    require_at_least(0, radius=radius)
    dimension = get_dimension(candidates, points)
    candidates = candidates.select("point_id", "coords")
    measure_cols = [expr.cast("long").alias(name) for name, expr in measures.items()]
    points = points.select("point_id", "coords", *measure_cols)
    measure_names = list(measures)
    limits = get_limits(points.sparkSession, dimension)
    local_candidates = collect_if_small(
        candidates, min(limits.tile_rows, limits.broadcast_rows)
    )
    block_rows = limits.task_rows
    if local_candidates is None:
        num_candidates = candidates.count()
        num_points, max_partition_rows = count_total_and_max_partition_rows(points)
        if num_candidates <= min(
            limits.broadcast_rows, num_points // _POINTS_PER_CANDIDATE
        ):
            points = _merge_small_partitions(points, max_partition_rows, num_candidates)
            local_candidates = candidates.toArrow()
            points = spread_out(points, num_points, max_partition_rows)
            # Tasks with several partitions or an above-average row count work block by block.
            block_rows = min(
                block_rows,
                max_partition_rows,
                -(-num_points // task_count(points.sparkSession)),
            )
    if local_candidates is not None:
        zeros = candidates.select(
            "point_id", *(lit(0).alias(name) for name in measure_names)
        )
        partials = _partial_ball_totals(
            local_candidates, points, radius, measure_names, block_rows
        ).unionByName(zeros)
        return partials.groupBy("point_id").agg(
            *(F.sum(name).alias(name) for name in measure_names)
        )

    centers = tile_points(
        merge_duplicate_points(candidates, measures=()), num_candidates, dimension
    )
    positions = merge_duplicate_points(points, measures=measure_names)
    sources = tile_points(positions, num_points, dimension, measure_names)
    position_totals = range_sums(centers, sources, radius).drop("point_id")
    candidate_axes = candidates.select("point_id", *axis_columns(dimension))
    return candidate_axes.join(position_totals, axis_names(dimension)).select(
        "point_id", *measure_names
    )


def _merge_small_partitions(
    points: DataFrame, max_partition_rows: int, num_candidates: int
) -> DataFrame:
    """Coalesce so that each task has several points per candidate, without leaving cores idle.

    A task shuffles one partial total per in-range candidate, however few points it reads.
    """
    max_points = max_partition_rows * points.rdd.getNumPartitions()
    num_tasks = -(-max_points // (_POINTS_PER_CANDIDATE * num_candidates))
    return points.coalesce(max(num_tasks, task_count(points.sparkSession)))


def _partial_ball_totals(
    candidates: pa.Table,
    points: DataFrame,
    radius: float,
    measure_names: list[str],
    block_rows: int,
) -> DataFrame:
    """Broadcast the candidates and return their partial totals for each block of points."""
    spark = points.sparkSession
    if candidates.num_rows == 0:
        return points.drop("coords").limit(0)
    ordered = candidates.take(spatial_order(get_axes(candidates)))
    broadcast = spark.sparkContext.broadcast(
        (ordered["point_id"].to_numpy(), get_axes(ordered))
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, centers = broadcast.value
        for block in blocks_of(batches, block_rows):
            axes, weights = sum_by_position(block, measure_names)
            order = spatial_order(axes)
            sums = ball_sums(centers, axes.take(order, axis=1), weights[order], radius)
            nonzero = sums.any(axis=1)
            yield pa.record_batch(
                [ids[nonzero].astype(np.int64), *sums[nonzero].T],
                ["point_id", *measure_names],
            )

    schema = ", ".join(f"{name} bigint" for name in ["point_id", *measure_names])
    return points.drop("point_id").mapInArrow(aggregate_partition, schema)


def ball_weights(candidates: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """Return each candidate's ``ball_weight``: the total weight within ``radius``, or 0."""
    return ball_totals(candidates, points, radius, {"ball_weight": col("weight")})


def max_weight_ball(
    candidates: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Return the candidate with the most weight within ``radius``, breaking ties by lowest id."""
    weights = ball_weights(candidates, points, radius)
    return weights.orderBy(desc("ball_weight"), "point_id").limit(1)


def sparse_points(points: DataFrame, radius: float, max_count: int) -> DataFrame:
    """Return the points with at most ``max_count`` points within ``radius``, including themselves.

    Grid cells with a diameter of at most ``radius`` and more than ``max_count`` points are pruned.
    The remaining points are sparse, so counting their neighbours takes linear work.
    """
    require_at_least(0, radius=radius, max_count=max_count)
    dimension = get_dimension(points)
    points = points.select("point_id", "coords")
    if radius == 0 or dimension > GRID_AXES:
        counts = ball_totals(points, points, radius, {"ball_count": lit(1)})
    else:
        cell_cols = snapped_axes(dimension, radius / math.sqrt(dimension))
        binned = points.withColumns(cell_cols)
        is_dense = (count("*") > max_count) & (cell_diameter_bound(dimension) <= radius)
        cells = (
            binned.groupBy(*cell_cols)
            .agg(is_dense.alias("crowded"))
            .where(~col("crowded"))
        )
        candidates = binned.join(
            prepare_lookup_table(cells), list(cell_cols), "left_semi"
        ).select("point_id", col("coords").alias("near_coords"))
        candidates = prepare_lookup_table(
            candidates, row_width=dimension * 3**dimension
        )
        neighbours = join_within(points.select("coords"), candidates, radius)
        counts = neighbours.groupBy("point_id").agg(count("*").alias("ball_count"))
    return counts.where(col("ball_count") <= max_count)


def approx_ball_counts(points: DataFrame, radius: float, tolerance: float) -> DataFrame:
    """Estimate the number of points within ``radius`` of every point.

    Points are snapped to the centers of small grid cells, and exact counts are computed per cell.
    The work per cell is bounded regardless of density. ``ball_estimate`` lies between the exact
    counts for ``radius - tolerance`` and ``radius + tolerance``.
    """
    if not tolerance > 0:
        raise InputError(f"tolerance must be positive, got {tolerance}")
    dimension = get_dimension(points)
    cell_cols = snapped_axes(dimension, tolerance / math.sqrt(dimension))
    snapped = points.select(
        "point_id", as_coords(array(*cell_cols.values()), dimension)
    )
    cells = checkpoint(merge_duplicate_points(with_unit_weight(snapped)))
    estimates = ball_totals(cells, cells, radius, {"ball_estimate": col("weight")})
    per_cell = cells.join(estimates, "point_id").select(
        *axis_columns(dimension), "ball_estimate"
    )
    point_cells = snapped.select("point_id", *axis_columns(dimension))
    joined = point_cells.join(prepare_lookup_table(per_cell), axis_names(dimension))
    return joined.select("point_id", "ball_estimate")
