"""Distance and grid cell expressions for points stored as ``array<double>``.

Euclidean distance sums the squared differences in coordinate order. Every expression here and
every NumPy kernel uses that order, so all plans produce bit-identical results and break ties
consistently.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    rint,
    size,
    sqrt,
    when,
    zip_with,
)

from reachwise.functions.parsing import is_finite

# Expressions are unrolled per axis up to this dimension, which keeps them eligible for codegen.
_UNROLLED_DIMENSIONS = 16

# Cell indices are exact up to this magnitude, given the cell padding margin.
MAX_CELL = 2**36
CELL_MARGIN = 2**-12


def axes(coords: Column | str, dimension: int) -> list[Column]:
    """Return one column per coordinate."""
    return [get(coords, axis) for axis in range(dimension)]


def is_valid_point(coords: Column | str, dimension: int) -> Column:
    """Return whether ``coords`` contains exactly ``dimension`` values, all finite."""
    has_expected_size = size(coords) == dimension
    if dimension > _UNROLLED_DIMENSIONS:
        return has_expected_size & forall(coords, is_finite)
    return reduce(
        operator.and_, map(is_finite, axes(coords, dimension)), has_expected_size
    )


def distance_between(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the distance between two points given as one column per coordinate."""
    diffs = [a - b for a, b in zip(left, right, strict=True)]
    return sqrt(reduce(operator.add, (diff * diff for diff in diffs)))


def euclidean_distance(
    left: Column | str, right: Column | str, dimension: int | None = None
) -> Column:
    """Return the distance between two arrays. Pass ``dimension`` to allow faster, unrolled code."""
    if dimension is not None and dimension <= _UNROLLED_DIMENSIONS:
        return distance_between(axes(left, dimension), axes(right, dimension))
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def norm_sql(diffs: Iterable[str]) -> str:
    """Build a SQL expression for the Euclidean norm of per-axis difference expressions.

    A long SQL string is parsed in one JVM call, whereas the Column API would make hundreds.
    """
    return f"sqrt({' + '.join(f'({diff}) * ({diff})' for diff in diffs)})"


def distances_to(
    axis_names: Sequence[str], positions: Sequence[Sequence[float]]
) -> Column:
    """Return the array of distances from the named coordinate columns to fixed positions."""

    def build_distance_sql(position: Sequence[float]) -> str:
        pairs = zip(axis_names, position, strict=True)
        return norm_sql(f"`{name}` - {float(value)!r}D" for name, value in pairs)

    return expr(f"array({', '.join(map(build_distance_sql, positions))})")


def grid_cell_index(coord: Column, cell_size: float) -> Column:
    """Return the index of the grid cell that contains a coordinate.

    Out-of-range coordinates are clamped to the outermost cell. Nearby points therefore always map
    to nearby cells, but points in the same cell may be far apart.
    """
    return floor(greatest(lit(-MAX_CELL), least(lit(MAX_CELL), coord / cell_size)))


def snap_to_grid(coord: Column, cell_size: float) -> Column:
    """Snap a coordinate to a grid point within ``cell_size / 2``. Huge values are unchanged."""
    step = cell_size * (1 - CELL_MARGIN)
    return when(F.abs(coord) < step * MAX_CELL, rint(coord / step) * step).otherwise(
        coord
    )
