"""Exact density-based clustering (DBSCAN) that never enumerates a core point's neighbours."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from reachwise.errors import InputError, require_at_least
from reachwise.frames import prepare_lookup_table
from reachwise.functions.geometry import axes, distance_between, euclidean_distance
from reachwise.operators.balls import sparse_points
from reachwise.operators.components import connected_components
from reachwise.operators.grid import (
    GRID_AXES,
    first_point_aggregates,
    join_within,
    snapped_axes,
)
from reachwise.operators.tiles import range_sums, tile_points
from reachwise.points import merge_duplicate_points, get_dimension, with_unit_weight
from reachwise.scratch import checkpoint, stage


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return each ``point_id`` with its ``role`` and ``cluster_id``.

    A point is ``core`` if at least ``min_points`` points, itself included, lie within ``radius``.
    Connected core points form a cluster, identified by its lowest core point id. A non-core point
    with a core neighbour is ``border`` and joins the cluster of the nearest one, with ties broken
    by lowest id. All other points are ``noise``.

    Core points in a grid cell whose diameter is below the radius are all connected, so the graph
    uses cells as vertices. Nearly all edges are found using only each cell's first point. Only
    nearby cells that remain in different components are then compared point by point.
    """
    dimension = get_dimension(points)
    require_at_least(1, min_points=min_points)
    if not radius > 0 or dimension > GRID_AXES:
        raise InputError(f"needs a positive radius and at most {GRID_AXES} coordinates")
    points = points.select("point_id", "coords")
    non_core_ids = prepare_lookup_table(
        sparse_points(points, radius, min_points - 1).select("point_id")
    )

    grid_cols = snapped_axes(dimension, radius / math.sqrt(dimension))
    snapped = points.join(non_core_ids, "point_id", "anti").withColumns(grid_cols)
    axis_cols = axes("coords", dimension)
    bbox = array(*map(F.min, axis_cols)).alias("low"), array(
        *map(F.max, axis_cols)
    ).alias("high")
    cells = snapped.groupBy(*grid_cols).agg(*first_point_aggregates(dimension), *bbox)
    cells = cells.withColumnsRenamed({"point_id": "cell", "coords": "near_coords"})
    cells = prepare_lookup_table(cells, row_width=4 * dimension * 3**dimension)
    core = stage(
        snapped.join(cells, list(grid_cols)).select("point_id", "coords", "cell"),
        "core",
    )
    labelled_core = core.join(
        prepare_lookup_table(_assign_cell_clusters(core, cells, radius)), "cell"
    )

    non_core = points.join(non_core_ids, "point_id").toDF("thin_id", "near_coords")
    non_core = prepare_lookup_table(non_core, row_width=dimension * 3**dimension)
    distance = euclidean_distance("coords", "near_coords", dimension)
    nearest_cluster = F.min(struct(distance, "point_id", "cluster_id"))[
        "cluster_id"
    ].alias("cluster_id")
    border_points = (
        join_within(labelled_core, non_core, radius)
        .groupBy("thin_id")
        .agg(nearest_cluster)
    )
    role = when(col("cluster_id").isNull(), "noise").otherwise("border")
    labelled_non_core = non_core.join(border_points, "thin_id", "left").select(
        "thin_id", role, "cluster_id"
    )
    return labelled_core.select(
        "point_id", lit("core").alias("role"), "cluster_id"
    ).union(labelled_non_core)


def _assign_cell_clusters(
    core: DataFrame, cells: DataFrame, radius: float
) -> DataFrame:
    """Return each ``cell``, identified by its lowest point id, with its ``cluster_id``."""
    first_points = cells.select(col("cell").alias("other"), "near_coords")
    components = _assign_cell_components(
        cells, join_within(core, first_points, radius).select("cell", "other")
    )
    if (extra_edges := _edges_between_components(core, components, radius)) is not None:
        components = _assign_cell_components(
            cells, extra_edges.union(components.select("cell", "part"))
        )
    cluster_ids = components.groupBy("part").agg(F.min("cell").alias("cluster_id"))
    return components.join(prepare_lookup_table(cluster_ids), "part").select(
        "cell", "cluster_id"
    )


def _assign_cell_components(cells: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.toDF("a", "b")).toDF("cell", "part")
    joined = cells.join(components, "cell", "left")
    return checkpoint(joined.withColumn("part", coalesce("part", "cell")))


def _edges_between_components(
    core: DataFrame, components: DataFrame, radius: float
) -> DataFrame | None:
    """Return pairs of cells in different components that contain neighbouring core points.

    Returns None if there are no candidate pairs to check.
    """
    dimension = get_dimension(core)
    cells = components.select(
        "cell", "part", "low", "high", col("near_coords").alias("coords")
    )
    other_cells = components.select("cell", "part", "low", "high", "near_coords").toDF(
        "other", "other_part", "other_low", "other_high", "near_coords"
    )
    candidate_pairs = prepare_lookup_table(
        join_within(cells, other_cells, 3 * radius)
        .where(
            (col("part") < col("other_part")) & (_min_box_distance(dimension) <= radius)
        )
        .select("cell", "other", monotonically_increasing_id().alias("group"))
    )
    if candidate_pairs.isEmpty():
        return None

    def build_tiles(cell_col: str):
        members = core.join(
            candidate_pairs.select(col(cell_col).alias("cell"), "group"), "cell"
        )
        positions = checkpoint(
            merge_duplicate_points(with_unit_weight(members), ["group"])
        )
        return tile_points(
            positions, positions.count(), dimension, ["weight"], grouped=True
        )

    matches = range_sums(build_tiles("cell"), build_tiles("other"), radius).where(
        col("weight") > 0
    )
    return (
        matches.select("group")
        .distinct()
        .join(candidate_pairs, "group")
        .select("cell", "other")
    )


def _min_box_distance(dimension: int) -> Column:
    bounds = zip(
        *(axes(name, dimension) for name in ("low", "high", "other_low", "other_high"))
    )
    gaps = [
        greatest(low - other_high, other_low - high, lit(0.0))
        for low, high, other_low, other_high in bounds
    ]
    return distance_between(gaps, [lit(0.0)] * dimension)
