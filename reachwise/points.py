"""Schema conventions and helpers for the point DataFrames used by the clustering operators.

* *Points* have a unique ``point_id`` and ``coords``, an ``array<double>`` of finite numbers with
  the same length in every row. The id reflects the input order and is used to break all ties.
* *Weighted points* also have a non-negative integer ``weight``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachwise.errors import InputError, require_at_least
from reachwise.functions.geometry import axes, is_valid_point

_DIMENSION_METADATA_KEY = "dimension"


def as_coords(array: Column, dimension: int) -> Column:
    """Alias an array as ``coords`` and store its dimension in metadata to avoid a lookup job."""
    return array.alias("coords", metadata={_DIMENSION_METADATA_KEY: dimension})


def get_dimension(*dfs: DataFrame) -> int:
    """Return the dimension of ``coords`` from column metadata, falling back to the first row.

    Raises:
        InputError: If the DataFrames have different dimensions.
    """
    dims = set()
    for points in dfs:
        if metadata_dim := points.schema["coords"].metadata.get(
            _DIMENSION_METADATA_KEY
        ):
            dims.add(metadata_dim)
        else:
            dims.update(size for (size,) in points.select(F.size("coords")).take(1))
    if len(dims) > 1:
        raise InputError(
            f"cannot compare points with {min(dims)} and {max(dims)} coordinates"
        )
    return max(dims, default=1)


def filter_valid_points(df: DataFrame, dimension: int) -> DataFrame:
    """Keep the rows whose ``coords`` are exactly ``dimension`` finite numbers, cast to doubles."""
    require_at_least(1, dimension=dimension)
    coords = as_coords(col("coords").cast("array<double>"), dimension)
    columns = [coords if name == "coords" else name for name in df.columns]
    return df.where(is_valid_point("coords", dimension)).select(*columns)


def filter_valid_weighted_points(df: DataFrame, dimension: int) -> DataFrame:
    """Keep the valid points with a non-negative ``weight``."""
    return filter_valid_points(df.where(col("weight") >= 0), dimension)


def with_unit_weight(points: DataFrame) -> DataFrame:
    """Set ``weight`` to 1 for every point."""
    return points.withColumn("weight", lit(1).cast("long"))


def axis_names(dimension: int, prefix: str = "x") -> list[str]:
    """Return the coordinate column names: ``x1``, ``x2`` and so on."""
    return [f"{prefix}{axis}" for axis in range(1, dimension + 1)]


def axis_columns(dimension: int, prefix: str = "x") -> list[Column]:
    """Return ``coords`` as one named column per coordinate."""
    named_axes = zip(
        axes("coords", dimension), axis_names(dimension, prefix), strict=True
    )
    return [axis.alias(name) for axis, name in named_axes]


def merge_duplicate_points(
    points: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = ("weight",)
) -> DataFrame:
    """Deduplicate points by coordinates, keeping the lowest id and summing the measures.

    Partial aggregation runs before the shuffle, so heavily duplicated points do not cause skew.
    """
    dimension = get_dimension(points)
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    merged = points.groupBy(*by, *axis_columns(dimension, "_x")).agg(
        F.min("point_id").alias("point_id"), *sum_exprs
    )
    coords = as_coords(F.array(*axis_names(dimension, "_x")), dimension)
    return merged.select(*by, "point_id", coords, *measures)
