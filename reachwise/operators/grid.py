"""Grouping and joining points by the cells of a regular grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, min_by, sequence

from reachwise.functions.geometry import (
    CELL_MARGIN,
    axes,
    grid_cell_index,
    distance_between,
    euclidean_distance,
    snap_to_grid,
)
from reachwise.points import as_coords, axis_names, get_dimension

# Cells use at most this many axes, since a cell has 3**axes neighbours.
GRID_AXES = 3


def join_within(points: DataFrame, sparse_df: DataFrame, radius: float) -> DataFrame:
    """Join each point with the rows of ``sparse_df`` whose ``near_coords`` lie within ``radius``.

    ``sparse_df`` must have few rows per cell. This bounds the number of join candidates per point,
    so the join scales linearly regardless of point density.
    """
    dimension = get_dimension(points)
    num_axes = min(dimension, GRID_AXES)
    cell_size = max(radius, 1e-150) * (1 + CELL_MARGIN)
    same_cell = []
    for name, point_axis, near_axis in zip(
        axis_names(num_axes, "_cell"),
        axes("coords", num_axes),
        axes("near_coords", num_axes),
    ):
        cell_index = grid_cell_index(near_axis, cell_size)
        sparse_df = sparse_df.withColumn(
            name, explode(sequence(cell_index - 1, cell_index + 1))
        )
        same_cell.append(col(name) == grid_cell_index(point_axis, cell_size))
    within_radius = euclidean_distance("coords", "near_coords", dimension) <= radius
    return points.join(sparse_df, [*same_cell, within_radius]).drop(
        *axis_names(num_axes, "_cell")
    )


def snapped_axes(dimension: int, cell_size: float) -> dict[str, Column]:
    """Return the columns that identify a point's grid cell by the cell's midpoint."""
    named_axes = zip(axis_names(dimension, "_snapped"), axes("coords", dimension))
    return {name: snap_to_grid(axis, cell_size) for name, axis in named_axes}


def cell_diameter_bound(dimension: int) -> Column:
    """Return the aggregate that bounds the distance between any two points of a group."""
    coordinates = axes("coords", dimension)
    return distance_between(
        list(map(F.max, coordinates)), list(map(F.min, coordinates))
    )


def first_point_aggregates(dimension: int) -> list[Column]:
    """Return the aggregates for the ``point_id`` and ``coords`` of a group's lowest-id point."""
    position = [min_by(axis, "point_id") for axis in axes("coords", dimension)]
    return [F.min("point_id").alias("point_id"), as_coords(array(*position), dimension)]
