"""Distance joins between two large point tables.

Each table is split into *tiles*: a bounded number of nearby points in one row, with their bounding
box. Tiles adapt to the data rather than a fixed grid, so a dense area becomes many tiles instead
of one hot key. A join first matches bounding boxes, from coarse groups of tiles down to single
tiles, and only then loads the points of the remaining candidate tile pairs.

Points can be tiled by an integer ``group``. They then match only points of the same group, so one
join serves many independent problems.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    nth_value,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reachwise.functions.geometry import norm_sql
from reachwise.kernels.blocks import (
    get_axes,
    blocks_of,
    group_row_indices,
    pack,
    unpack,
    with_columns,
)
from reachwise.kernels.neighbours import (
    Nearest,
    ball_sums,
    point_chunk_size,
    spatial_order,
)
from reachwise.points import axis_names
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits, task_count

# A tile id is its partition number followed by this many bits, so dropping low bits of the id
# gives progressively larger groups of neighbouring tiles.
_PARTITION_SHIFT = 33
_FANOUT_BITS = 4
_MIN_PARTITION_ROWS = 4096


@dataclass(frozen=True)
class Tiles:
    """A tiled point table.

    Attributes:
        rows: ``tile``, its ``group`` (0 if ungrouped), its bounding box ``lo1``.. and ``hi1``..,
            the total of each measure, and the serialized ``points``.
        measures: The integer point columns that range sums aggregate.
        partitions_per_task: How many partitions fit in one task.
        identity: The key columns that uniquely identify a point.
    """

    rows: DataFrame
    max_points: int
    dimension: int
    measures: tuple[str, ...]
    num_partitions: int
    partitions_per_task: int
    identity: tuple[str, ...]

    def flat_map(
        self,
        kernel: Callable[..., Iterable[pa.RecordBatch]],
        schema: StructType | str,
        *columns: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each tile's points and ``columns`` values, and flatten the output."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed, *values in zip(*batch.columns):
                    yield from kernel(
                        unpack(packed), *(value.as_py() for value in values)
                    )

        return self.rows.select("points", *columns).mapInArrow(map_batches, schema)

    def where(self, predicate: Callable[..., np.ndarray], *columns: str) -> "Tiles":
        """Filter each tile's points by the mask that ``predicate`` returns, without a shuffle."""
        measures = self.measures

        def filter_tile(
            block: pa.Table, tile_id: int, *values
        ) -> Iterator[pa.RecordBatch]:
            if filtered := block.filter(predicate(block, *values)):
                yield _build_tile_row(filtered, measures).append_column(
                    "tile", pa.array([tile_id])
                )

        schema = f"{_build_tile_schema(self.dimension, measures)}, tile bigint"
        return replace(
            self, rows=checkpoint(self.flat_map(filter_tile, schema, "tile", *columns))
        )


def _build_tile_schema(dimension: int, measures: Sequence[str]) -> str:
    box_fields = [
        f"{name} double"
        for name in axis_names(dimension, "lo") + axis_names(dimension, "hi")
    ]
    measure_fields = [f"{name} bigint" for name in measures]
    return ", ".join(["group bigint", *box_fields, *measure_fields, "points binary"])


def _build_tile_row(block: pa.Table, measures: Sequence[str]) -> pa.RecordBatch:
    axes = get_axes(block)
    row = {
        "group": block["group"][0].as_py() if "group" in block.column_names else 0,
        **dict(zip(axis_names(len(axes), "lo"), axes.min(axis=1))),
        **dict(zip(axis_names(len(axes), "hi"), axes.max(axis=1))),
        **{name: block[name].to_numpy().sum() for name in measures},
        "points": pack(block.take(spatial_order(axes))),
    }
    return pa.RecordBatch.from_pylist([row])


def tile_points(
    points: DataFrame,
    num_points: int,
    dimension: int,
    measures: Sequence[str] = (),
    grouped: bool = False,
) -> Tiles:
    """Split at most ``num_points`` points into tiles, with one ``group`` per tile if ``grouped``.

    The table is range-partitioned into strips on the first axis and, if there are many partitions,
    again on the second axis. Each task then splits its partition into tiles. The point id is part
    of the sort key, so that duplicate coordinates do not cause skew.
    """
    spark = points.sparkSession
    limits = get_limits(spark, dimension)
    max_useful_partitions = num_points // min(_MIN_PARTITION_ROWS, limits.tile_rows)
    min_partitions = max(1, -(-num_points // limits.task_rows))
    num_partitions = max(min_partitions, min(task_count(spark), max_useful_partitions))

    group_keys = ["group"] if grouped else []
    long_columns = (col(name).cast("long") for name in (*group_keys, *measures))
    partitioned = points.select("point_id", "coords", *long_columns)
    sort_keys = [*group_keys, get("coords", 0), "point_id"]
    if dimension > 1 and num_partitions > 2**_FANOUT_BITS:
        strips = partitioned.repartitionByRange(math.isqrt(num_partitions), *sort_keys)
        partitioned = strips.withColumn("strip", spark_partition_id())
        sort_keys = ["strip", *group_keys, get("coords", 1), "point_id"]
    partitioned = partitioned.repartitionByRange(num_partitions, *sort_keys).drop(
        "strip"
    )

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, 2 * limits.task_rows):
            block, coordinates = block.combine_chunks(), get_axes(block)
            for indices in group_row_indices(block, group_keys):
                ordered = indices[
                    spatial_order(coordinates.take(indices, axis=1), limits.tile_rows)
                ]
                for start in range(0, len(ordered), limits.tile_rows):
                    yield _build_tile_row(
                        block.take(ordered[start : start + limits.tile_rows]), measures
                    )

    rows = partitioned.mapInArrow(build_tiles, _build_tile_schema(dimension, measures))
    rows = checkpoint(rows.withColumn("tile", monotonically_increasing_id()))
    partition_layout = num_partitions, num_partitions // min_partitions
    return Tiles(
        rows,
        num_points,
        dimension,
        tuple(measures),
        *partition_layout,
        (*group_keys, "point_id"),
    )


def _iter_levels(left: Tiles, right: Tiles) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield both sides' bounding boxes from coarse to fine. All top-level boxes have parent 0."""
    partition_bits = (max(left.num_partitions, right.num_partitions) - 1).bit_length()
    shifts = [0]
    if partition_bits > _FANOUT_BITS:
        shifts += range(
            _PARTITION_SHIFT, _PARTITION_SHIFT + partition_bits, _FANOUT_BITS
        )
    for shift, parent_shift in reversed(list(zip(shifts, [*shifts[1:], 63]))):
        yield _build_bounding_boxes(
            left, "left", shift, parent_shift
        ), _build_bounding_boxes(right, "right", shift, parent_shift)


def _build_bounding_boxes(
    tiles: Tiles, side: str, shift: int, parent_shift: int
) -> DataFrame:
    """Return boxes with their ``first`` and ``last`` group. Single tiles also have a ``group``."""
    aggregations = {
        "first": F.min,
        "last": F.max,
        **dict.fromkeys(axis_names(tiles.dimension, "lo"), F.min),
        **dict.fromkeys(axis_names(tiles.dimension, "hi"), F.max),
        **dict.fromkeys(tiles.measures, F.sum),
        **dict.fromkeys({"radius"} & {*tiles.rows.columns}, F.max),
    }
    rows = tiles.rows.withColumns(dict.fromkeys(["first", "last"], col("group")))
    ids = [shiftright("tile", shift), shiftright("tile", parent_shift).alias("parent")]
    if shift == 0:
        boxes = rows.select(*ids, *aggregations, "group")
    else:
        boxes = rows.groupBy(*ids).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )
    return boxes.toDF(side, *(f"{side}_{name}" for name in boxes.columns[1:]))


def _expand_child_pairs(
    pairs: DataFrame | None, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Expand each pair of boxes into the pairs of their children. A null right box stays null."""
    if "left_group" in left.columns:
        groups_overlap = expr("left_group = right_group")
    else:
        groups_overlap = expr("left_first <= right_last AND right_first <= left_last")
    if pairs is None:
        return left.join(
            right, groups_overlap & (col("left_parent") == col("right_parent")), "left"
        )
    parents = pairs.withColumnsRenamed({"left": "left_parent", "right": "partner"})
    join_condition = groups_overlap & (col("partner") == col("right_parent"))
    return parents.join(left, "left_parent").join(right, join_condition, "left")


def _box_distance_bounds(dimension: int) -> tuple[Column, Column]:
    """Return the minimum and maximum possible distance between the boxes of a pair.

    The maximum is null if the boxes span more than one group.
    """
    bounds = list(zip(axis_names(dimension, "lo"), axis_names(dimension, "hi")))
    min_deltas = (
        f"greatest(left_{lo} - right_{hi}, right_{lo} - left_{hi}, 0D)"
        for lo, hi in bounds
    )
    max_deltas = (
        f"greatest(left_{hi} - right_{lo}, right_{hi} - left_{lo})" for lo, hi in bounds
    )
    is_single_group = expr("left_first = right_last AND right_first = left_last")
    return expr(norm_sql(min_deltas)), when(is_single_group, expr(norm_sql(max_deltas)))


def _apply_tile_kernel(
    pairs: DataFrame,
    left: Tiles,
    right: Tiles,
    kernel: Callable[..., pa.Table],
    schema: str,
    *aggregates: Column,
) -> DataFrame:
    """Call ``kernel`` with each left tile, its matched right points, and aggregates of its pairs.

    If the matched right tiles do not fit in one task, the left tile is processed once per chunk
    (``share``) of them, and the caller must merge the partial results by point.
    """
    agg_names = [f"figure{i}" for i in range(len(aggregates))]
    chunk_keys = ["left", "share"]
    chunk_id = expr(
        f"coalesce(right >> {_PARTITION_SHIFT}, 0) div {right.partitions_per_task}"
    )
    required_tiles = array_prepend(collect_list("right"), col("left"))
    assignments = (
        pairs.groupBy("left", chunk_id.alias("share"))
        .agg(
            required_tiles.alias("needed"),
            *(agg.alias(name) for name, agg in zip(agg_names, aggregates)),
        )
        .select(*chunk_keys, *agg_names, posexplode("needed").alias("turn", "tile"))
        .withColumn("is_left", col("turn") == 0)
    )
    tiles = left.rows.selectExpr("tile", "true AS is_left", "points").union(
        right.rows.selectExpr("tile", "false AS is_left", "points")
    )

    def process_chunk(rows: pa.Table) -> pa.Table:
        left_block, *right_blocks = map(unpack, rows.sort_by("turn")["points"])
        values = (rows[name][0].as_py() for name in agg_names)
        return kernel(
            left_block,
            pa.concat_tables(right_blocks) if right_blocks else None,
            *values,
        )

    num_tasks = max(
        task_count(pairs.sparkSession), left.num_partitions, right.num_partitions
    )
    task_id = expr(
        f"int(((left >> {_PARTITION_SHIFT}) + (left & 65535) + share) % {num_tasks})"
    )
    joined = assignments.join(tiles, ["tile", "is_left"]).withColumn("task", task_id)
    return (
        joined.repartitionById(num_tasks, "task")
        .groupBy("task", *chunk_keys)
        .applyInArrow(process_chunk, schema)
    )


def range_sums(centers: Tiles, points: Tiles, radius: float | Column) -> DataFrame:
    """Return each center's keys, ``x1``.. and the summed measures of points within ``radius``.

    A box that is entirely in range contributes its precomputed total, so points are compared only
    along a ball's boundary and the cost grows far more slowly than the number of pairs in range.

    Args:
        radius: A constant, or a column of the centers' tiles that holds a per-group radius.
    """
    centers = replace(
        centers, rows=centers.rows.withColumn("radius", lit(radius).cast("double"))
    )
    (min_distance, max_distance), radius = _box_distance_bounds(centers.dimension), col(
        "left_radius"
    )
    is_contained = coalesce(max_distance <= radius, lit(False))
    measures = points.measures
    pairs = None
    sums = [F.sum(name).alias(name) for name in measures]
    for left, right in _iter_levels(centers, points):
        if pairs is None:
            children = _expand_child_pairs(None, left, right).withColumns(
                dict.fromkeys(measures, lit(0))
            )
        else:
            children = _expand_child_pairs(
                pairs.groupBy("left", "right").agg(*sums), left, right
            )
        # For pairs entirely in or out of range, null the right box and keep only the partial sums.
        pairs = children.select(
            "left",
            radius,
            when((min_distance <= radius) & ~is_contained, col("right")).alias("right"),
            *(
                when(is_contained, col(f"right_{m}")).otherwise(col(m)).alias(m)
                for m in measures
            ),
        )

    key_columns = list(centers.identity)
    axis_columns = axis_names(centers.dimension)

    def sum_in_range(
        block: pa.Table,
        boundary_points: pa.Table | None,
        tile_radius: float,
        *partial_sums: int,
    ) -> pa.Table:
        axes = get_axes(block)
        totals = np.tile(partial_sums, (block.num_rows, 1))
        if boundary_points is not None:
            weights = np.column_stack(
                [boundary_points[name].to_numpy() for name in measures]
            )
            totals += ball_sums(axes, get_axes(boundary_points), weights, tile_radius)
        columns = {**dict(zip(axis_columns, axes)), **dict(zip(measures, totals.T))}
        return with_columns(block.select(key_columns), **columns)

    fields = (*key_columns, *axis_columns, *measures)
    schema = ", ".join(
        f"{name} {'double' if name in axis_columns else 'bigint'}" for name in fields
    )
    partial_results = _apply_tile_kernel(
        pairs, centers, points, sum_in_range, schema, F.max(radius), *sums
    )
    if points.num_partitions <= points.partitions_per_task:
        return partial_results
    return partial_results.groupBy(*key_columns, *axis_columns).agg(*sums)


def find_nearest_neighbours(
    points: Tiles, centers: Tiles, runner_up: bool
) -> DataFrame:
    """Return each point's keys with the ``center_id`` and ``distance`` of its nearest center.

    A box of centers is pruned when its minimum distance exceeds the maximum distance of another
    box, or of two other boxes if ``runner_up`` is set.
    """
    min_distance, max_distance = _box_distance_bounds(points.dimension)
    distance_window = Window.partitionBy("left").orderBy(max_distance.asc_nulls_last())
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_bound = coalesce(
        nth_value(max_distance, 2 if runner_up else 1).over(full_window), lit(math.inf)
    )
    pairs = None
    for left, right in _iter_levels(points, centers):
        children = _expand_child_pairs(pairs, left, right).withColumn(
            "enough", upper_bound
        )
        pairs = children.where(min_distance <= col("enough")).select("left", "right")
    key_columns = list(points.identity)
    chunk_size = point_chunk_size(points.max_points, centers.max_points)

    def find_nearest(block: pa.Table, candidates: pa.Table) -> pa.Table:
        nearest = Nearest.unknown(block.num_rows, runner_up)
        nearest.search(
            get_axes(block),
            get_axes(candidates),
            candidates["point_id"].to_numpy(),
            chunk_size,
        )
        return with_columns(block.select(key_columns), **nearest.columns())

    schema = (
        "".join(f"{name} bigint, " for name in key_columns)
        + "center_id bigint, distance double"
    )
    partial_results = _apply_tile_kernel(
        pairs, points, centers, find_nearest, schema + ", runner_up double" * runner_up
    )
    if centers.num_partitions <= centers.partitions_per_task:
        return partial_results
    closest = F.min(struct("distance", "center_id"))
    aggregates = [
        closest["center_id"].alias("center_id"),
        closest["distance"].alias("distance"),
    ]
    if runner_up:
        distances = flatten(collect_list(array("distance", "runner_up")))
        aggregates.append(sort_array(distances)[1].alias("runner_up"))
    return partial_results.groupBy(*key_columns).agg(*aggregates)
