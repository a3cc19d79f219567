"""Fixed-radius coresets: representatives that cover all points within a given radius.

Space is partitioned into square blocks, and each block greedily selects representatives among its
points that are more than the radius from its border, so selections in different blocks cannot
conflict. The blocks are then shifted and the selection repeated, until every point has been in the
interior once. Covered points are dropped in each round. The result depends only on the points.
"""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

from reachwise.errors import InputError
from reachwise.functions.geometry import CELL_MARGIN, axes, grid_cell_index
from reachwise.kernels.blocks import get_axes, group_row_indices, with_columns
from reachwise.kernels.neighbours import distances_from
from reachwise.operators.grid import GRID_AXES, first_point_aggregates, snapped_axes
from reachwise.operators.scoring import compute_center_weights, find_uncovered_points
from reachwise.points import axis_names, get_dimension
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits, task_count

# Blocks are shifted by this many cells, each as wide as the radius, between selection rounds.
_SHIFT_CELLS = 3

# Subcells per radius, by dimension. A block then has about 100,000 of them.
_SUBCELLS_PER_RADIUS = {1: 16_384, 2: 32, 3: 4}


def fixed_radius_coreset(points: DataFrame, radius: float) -> DataFrame:
    """Select representatives more than ``radius`` apart that cover every point within ``radius``.

    Only the first uncovered point of each subcell is a candidate, which bounds the block size
    regardless of data density. Points left uncovered are retried in the next iteration. Each
    representative's ``weight`` counts the points nearest to it.
    """
    spark = points.sparkSession
    dimension = get_dimension(points)
    if not radius > 0 or dimension > GRID_AXES:
        raise InputError(f"needs a positive radius and at most {GRID_AXES} coordinates")
    points = points.select("point_id", "coords")
    cells = [
        grid_cell_index(axis, radius * (1 + CELL_MARGIN))
        for axis in axes("coords", dimension)
    ]
    subcells = snapped_axes(dimension, radius / _SUBCELLS_PER_RADIUS[dimension])

    uncovered = points
    representatives = points.limit(0)
    while True:
        first_points = uncovered.groupBy(*subcells.values()).agg(
            *first_point_aggregates(dimension)
        )
        candidates = first_points.select(*points.columns, lit(False).alias("chosen"))
        pool = checkpoint(
            candidates.unionByName(representatives.withColumn("chosen", lit(True)))
        )
        num_buckets = max(
            task_count(spark), 4 * pool.count() // get_limits(spark).task_rows
        )
        for round_index in range(dimension + 1):
            pool = _select_representatives(
                pool, radius, cells, round_index * _SHIFT_CELLS, num_buckets
            )
        representatives = checkpoint(pool.drop("chosen"))
        centers = representatives.withColumnRenamed("point_id", "center_id")
        uncovered = checkpoint(
            find_uncovered_points(uncovered, centers, radius).select(points.columns)
        )
        if uncovered.isEmpty():
            weighted = centers.join(
                compute_center_weights(points, centers), "center_id"
            )
            return weighted.withColumnRenamed("center_id", "point_id")


def _block_width_in_cells(cells: list[Column]) -> int:
    return _SHIFT_CELLS * (len(cells) + 1)


def _block_key_columns(cells: list[Column], shift: int) -> dict[str, Column]:
    block_indices = (
        floor((cell + shift) / _block_width_in_cells(cells)) for cell in cells
    )
    return dict(zip(axis_names(len(cells), "block"), block_indices))


def _select_representatives(
    pool: DataFrame, radius: float, cells: list[Column], shift: int, num_buckets: int
) -> DataFrame:
    """Run one selection round per block; return the representatives and remaining candidates."""
    block_columns = _block_key_columns(cells, shift)
    width = _block_width_in_cells(cells)
    schema = pool.schema.toNullable()
    keys = list(block_columns)

    def select_in_bucket(bucket: pa.Table) -> pa.Table:
        # Sort existing representatives first, then interior candidates, then border points.
        bucket = bucket.sort_by([("rank", "ascending"), ("point_id", "ascending")])
        coordinates = get_axes(bucket)
        ranks = bucket["rank"].to_numpy()
        keep_indices = []
        for remaining in group_row_indices(bucket, keys):
            while len(remaining) and ranks[remaining[0]] < 2:
                keep_indices.append(remaining[:1].copy())
                positions = coordinates.take(remaining, axis=1)
                remaining = remaining[
                    distances_from(positions, positions[:, 0]) > radius
                ]
            keep_indices.append(remaining)
        keep_indices = np.concatenate(keep_indices)
        return with_columns(
            bucket.take(keep_indices), chosen=ranks[keep_indices] < 2
        ).select(schema.names)

    offsets = (pmod(cell + shift, lit(width)) for cell in cells)
    at_border = reduce(operator.or_, (offset.isin(0, width - 1) for offset in offsets))
    rank = when(col("chosen"), 0).when(~at_border, 1).otherwise(2)
    return (
        pool.withColumns({**block_columns, "rank": rank})
        .withColumn("bucket", pmod(F.hash(*keys), lit(num_buckets)))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(select_in_bucket, schema)
    )
