"""Nearest-center joins. Ties between equally near centers are broken by the lowest id.

The number of centers is checked first and selects one of three equivalent plans: a few centers are
inlined into a JVM expression, a bounded number are broadcast, and any larger table is joined tile
by tile. Only the last plan shuffles the points.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
)
from pyspark.sql.types import StructType

from reachwise.frames import (
    collect_if_small,
    null_safe_join,
    prepare_lookup_table,
    select_schema,
)
from reachwise.functions.geometry import (
    axes,
    distances_to,
    euclidean_distance,
    norm_sql,
)
from reachwise.kernels.blocks import (
    get_axes,
    blocks_of,
    group_row_indices,
    with_columns,
)
from reachwise.kernels.neighbours import (
    Nearest,
    distances_from,
    point_chunk_size,
    spatial_order,
)
from reachwise.operators.ranking import number_rows
from reachwise.operators.tiles import find_nearest_neighbours, tile_points
from reachwise.points import as_coords, axis_columns, axis_names, get_dimension
from reachwise.settings import get_limits, task_count

# Beyond this many coordinates in total, the generated method is too long for the JVM to compile.
_INLINE_COORDINATES = 80
# With at least this many centers, spatially sorting the points costs less than it saves.
_INDEXED_CENTERS = 256
_BLOCK_ROWS = 262_144

MatchReducer = Callable[[pa.Table], pa.Table]


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    center_id: str = "center_id",
    runner_up: bool = False,
) -> DataFrame:
    """Add the id of each point's nearest center and the ``distance`` to it.

    Args:
        centers: ``coords`` and a unique integer id. Without centers the results are null.
        center_id: The name of the id column, in ``centers`` and in the result.
        runner_up: Also add ``runner_up``, the distance to the second-nearest center, which is
            infinite if there is only one center.
    """
    dimension = get_dimension(points, centers)
    points = points.drop(center_id, "distance")
    centers = centers.select(center_id, "coords")
    local_centers = collect_if_small(
        centers, get_limits(points.sparkSession, dimension).broadcast_rows
    )
    distance_columns = ["distance", "runner_up"] if runner_up else ["distance"]
    if local_centers is None:
        matched = _match_tiles(points, centers, center_id, runner_up)
    elif local_centers.num_rows == 0:
        null_value = lit(None).cast("double")
        matched = points.withColumns(
            dict.fromkeys([center_id, *distance_columns], null_value)
        )
    elif local_centers.num_rows * dimension <= _INLINE_COORDINATES:
        matched = _match_inline(points, local_centers.sort_by(center_id), center_id)
    else:
        matched = _match_broadcast(
            points, local_centers, StructType(), center_id, runner_up
        )
    typed_id = col(center_id).cast(centers.schema[center_id].dataType)
    return matched.select(*points.columns, typed_id, *distance_columns)


def _match_inline(points: DataFrame, centers: pa.Table, center_id: str) -> DataFrame:
    """Match points to centers inlined as literals. ``centers`` must be sorted by id."""
    positions = centers["coords"].to_pylist()
    dimension = len(positions[0])
    names = axis_names(dimension, "_x")
    # Coordinates are never null; marking them non-nullable removes null checks from generated code.
    non_null_axes = [coalesce(axis, lit(0.0)) for axis in axes("coords", dimension)]
    distance = array_min("_distances")
    nearest_index = array_position("_distances", distance).cast("int")
    # Exploding a one-element array keeps later filters from copying the distance expressions.
    distances = explode(array(distances_to(names, positions)))
    return (
        points.withColumns(dict(zip(names, non_null_axes)))
        .withColumn("_distances", distances)
        .withColumns(
            {
                center_id: element_at(
                    lit(centers[center_id].to_numpy()), nearest_index
                ),
                "distance": distance,
                "runner_up": coalesce(get(sort_array("_distances"), 1), lit(np.inf)),
            }
        )
    )


def _sort_and_deduplicate_centers(centers: pa.Table, center_id: str) -> pa.Table:
    """Sort centers spatially, keeping only the lowest id and one runner-up per position."""
    centers = centers.sort_by(center_id)
    sort_indices = np.lexsort(get_axes(centers))
    positions = get_axes(centers)[:, sort_indices]
    keep_mask = np.ones(centers.num_rows, bool)
    keep_mask[2:] = (positions[:, 2:] != positions[:, :-2]).any(axis=0)
    centers = centers.take(sort_indices[keep_mask])
    return centers.take(spatial_order(get_axes(centers)))


def _match_broadcast(
    points: DataFrame,
    centers: pa.Table,
    set_key_schema: StructType,
    center_id: str,
    runner_up: bool = False,
    condense: MatchReducer | None = None,
) -> DataFrame:
    """Match points to broadcast centers.

    If ``set_key_schema`` has fields, return one row per point and set, without ``coords``.
    """
    spark = points.sparkSession
    keys = set_key_schema.names
    center_sets = [
        _sort_and_deduplicate_centers(centers.take(rows), center_id)
        for rows in group_row_indices(centers, keys)
    ]
    max_set_size = max((center_set.num_rows for center_set in center_sets), default=1)
    broadcast_sets = spark.sparkContext.broadcast(center_sets)
    block_rows = min(_BLOCK_ROWS, get_limits(spark, get_dimension(points)).task_rows)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, block_rows):
            chunk_size = point_chunk_size(block.num_rows, max_set_size)
            if max_set_size >= _INDEXED_CENTERS:
                block = block.take(spatial_order(get_axes(block), chunk_size))
            coordinates = get_axes(block)
            for center_set in broadcast_sets.value:
                nearest = Nearest.unknown(block.num_rows, runner_up)
                if center_set.num_rows >= _INDEXED_CENTERS:
                    nearest.search(
                        coordinates,
                        get_axes(center_set),
                        center_set[center_id].to_numpy(),
                        chunk_size,
                    )
                else:
                    nearest.scan(
                        coordinates,
                        get_axes(center_set),
                        center_set[center_id].to_numpy(),
                    )
                new_columns = {
                    key: pa.repeat(center_set[key][0], block.num_rows) for key in keys
                }
                new_columns |= zip(
                    [center_id, "distance", "runner_up"], nearest.columns().values()
                )
                result = with_columns(
                    block.drop_columns("coords") if keys else block, **new_columns
                )
                yield from (condense(result) if condense else result).to_batches()

    point_fields = [
        field for field in points.schema if field.name != "coords" or not keys
    ]
    result_ddl = (
        f"`{center_id}` bigint, distance double" + ", runner_up double" * runner_up
    )
    schema = StructType(
        [*point_fields, *set_key_schema, *StructType.fromDDL(result_ddl)]
    )
    return points.mapInArrow(match_batches, schema.toNullable())


def _match_tiles(
    points: DataFrame,
    centers: DataFrame,
    center_id: str,
    runner_up: bool,
    grouped: bool = False,
) -> DataFrame:
    """Match any number of centers by a tile join, within each ``group`` if ``grouped``."""
    dimension = get_dimension(points, centers)
    keys = ["group"] if grouped else []
    # Among centers at the same position only the lowest id can match; any other is the runner-up.
    candidate_ids = array(F.min(center_id), *([F.max(center_id)] if runner_up else []))
    candidates = (
        centers.groupBy(*keys, *axis_columns(dimension))
        .agg(array_distinct(candidate_ids).cast("array<bigint>").alias("ids"))
        .select(
            *keys,
            explode("ids").alias("point_id"),
            as_coords(array(*axis_names(dimension)), dimension),
        )
    )
    tiled_inputs = (
        tile_points(df, df.count(), dimension, grouped=grouped)
        for df in (points, candidates)
    )
    nearest = find_nearest_neighbours(*tiled_inputs, runner_up).withColumnRenamed(
        "center_id", center_id
    )
    return points.join(nearest, [*keys, "point_id"])


def nearest_in_each_set(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str],
    center_id: str = "center_id",
    condense: MatchReducer | None = None,
) -> DataFrame:
    """Match every point with its nearest center in each of several alternative sets of centers.

    If all sets fit in one broadcast, this is one scan of the points, and otherwise one tile join.
    The result has the points' columns except ``coords``, the set's keys, the center's id and
    ``distance``.

    Args:
        set_keys: The columns of ``centers`` that identify a set.
        condense: Reduces a block of one set's matches to what the caller needs, such as
            :func:`top_distances_reducer` or :func:`weight_totals_reducer`. A plan may or may not
            apply it.
    """
    broadcast_limit = get_limits(
        points.sparkSession, get_dimension(points, centers)
    ).broadcast_rows
    centers = centers.select(*set_keys, center_id, "coords")
    if (local_centers := collect_if_small(centers, broadcast_limit)) is not None:
        set_key_schema = select_schema(centers, set_keys)
        matched = _match_broadcast(
            points, local_centers, set_key_schema, center_id, condense=condense
        )
    else:
        set_lookup = number_rows(centers.select(*set_keys).distinct(), set_keys)
        set_lookup = prepare_lookup_table(
            set_lookup.withColumnRenamed("place", "group")
        )
        all_set_ids = explode(sequence(lit(1), lit(set_lookup.count())))
        replicated_points = points.withColumn("group", all_set_ids)
        keyed_centers = null_safe_join(centers, set_lookup, set_keys)
        matched = _match_tiles(
            replicated_points, keyed_centers, center_id, runner_up=False, grouped=True
        )
        matched = matched.join(set_lookup, "group").drop("group", "coords")
    return matched.withColumn(
        center_id, col(center_id).cast(centers.schema[center_id].dataType)
    )


def top_distances_reducer(count: int) -> MatchReducer:
    """Return a reducer that keeps the ``count`` matches with the largest distances."""

    def keep_farthest(matches: pa.Table) -> pa.Table:
        limit = min(count, matches.num_rows)
        return matches.take(
            np.argpartition(-matches["distance"].to_numpy(), limit - 1)[:limit]
        )

    return keep_farthest


def weight_totals_reducer(center_id: str, radii: Sequence[float] = ()) -> MatchReducer:
    """Return a reducer that sums ``weight`` into one match per center and distance band.

    The bands are delimited by ``radii``.
    """

    def sum_weights(matches: pa.Table) -> pa.Table:
        band = np.searchsorted(sorted(radii), matches["distance"].to_numpy())
        numbered = with_columns(matches, band=band, row=np.arange(matches.num_rows))
        groups = numbered.group_by([center_id, "band"], use_threads=False)
        totals = groups.aggregate([("row", "min"), ("weight", "sum")])
        return with_columns(
            matches.take(totals["row_min"]), weight=totals["weight_sum"]
        )

    return sum_weights


def distance_to_group_centers(
    points: DataFrame, centers: DataFrame, by: Sequence[str], max_centers: int
) -> DataFrame:
    """Add the ``distance`` to the nearest center of each point's own group.

    Each group's centers (at most ``max_centers``) are collected into one array, so each point is
    joined with one row. Points in groups without centers are dropped.
    """
    dimension = get_dimension(points)
    group_centers = centers.groupBy(*by).agg(collect_list("coords").alias("_centers"))

    def distance_sql(center: str) -> str:
        return norm_sql(
            f"get(coords, {axis}) - get({center}, {axis})" for axis in range(dimension)
        )

    # Reading a coordinate from an array generates about four times as much code as a literal.
    if 4 * max_centers * dimension <= _INLINE_COORDINATES:
        distance_exprs = (
            distance_sql(f"get(_centers, {index})") for index in range(max_centers)
        )
        distances = expr(f"array({', '.join(distance_exprs)})")
    else:
        distances = expr(f"transform(_centers, center -> {distance_sql('center')})")
    joined = null_safe_join(
        points,
        prepare_lookup_table(group_centers, row_width=max_centers * dimension),
        by,
    )
    return joined.withColumn("distance", array_min(distances)).drop("_centers")


def distances_to_all(
    points: DataFrame, centers: DataFrame, center_id: str = "center_id"
) -> DataFrame:
    """Return one row per point and center, with ``distance`` in place of the point's ``coords``.

    The centers are broadcast if they fit. Otherwise the tables are cross joined block by block.
    """
    spark = points.sparkSession
    dimension = get_dimension(points, centers)
    limits = get_limits(spark, dimension)
    point_columns = points.drop("coords").columns
    local_centers = collect_if_small(
        centers.select(center_id, "coords"), limits.broadcast_rows
    )
    if local_centers is None:
        num_blocks = task_count(spark)
        all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
        block_keys = pmod(F.hash(*point_columns), num_blocks), pmod(
            F.hash(center_id), num_blocks
        )
        left = points.select(
            "*", block_keys[0].alias("_row"), all_block_ids.alias("_column")
        )
        right = centers.select(center_id, "coords", all_block_ids, block_keys[1])
        pairs = left.join(
            right.toDF(center_id, "_at", "_row", "_column"), ["_row", "_column"]
        )
        distance = euclidean_distance("coords", "_at", dimension).alias("distance")
        return pairs.select(*point_columns, center_id, distance)
    broadcast_centers = spark.sparkContext.broadcast(local_centers)

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, limits.tile_rows):
            coordinates = get_axes(block)
            attributes = block.drop_columns("coords")
            for identifier, position in zip(*broadcast_centers.value.columns):
                new_columns = {
                    center_id: pa.repeat(identifier, block.num_rows),
                    "distance": distances_from(coordinates, position.as_py()),
                }
                yield from with_columns(attributes, **new_columns).to_batches()

    new_fields = select_schema(centers, [center_id], "distance double")
    return points.mapInArrow(
        compute_distances,
        StructType([*select_schema(points, point_columns), *new_fields]),
    )
