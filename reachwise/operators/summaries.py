"""Bounded-size point summaries whose error bounds hold over any number of incremental updates."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from reachwise.errors import require_at_least
from reachwise.kernels.blocks import (
    get_axes,
    blocks_of,
    group_row_indices,
    with_columns,
)
from reachwise.kernels.cells import FINEST_LEVEL, finest_cells
from reachwise.kernels.traversal import Traversal
from reachwise.operators.coreset import partition_local_coreset, farthest_first
from reachwise.points import get_dimension
from reachwise.settings import get_limits, task_count

CELL_FIELDS = "point_id bigint, coords array<double>, weight bigint, level int"
NET_FIELDS = (
    "point_id bigint, coords array<double>, weight bigint, reach double, spacing double"
)

# Approximate number of task summaries per intermediate merge, used when there are many tasks.
_MERGE_FAN_IN = 8
# Safety factor for floating-point rounding error when summing distances.
_ROUND_UP = 1 + 1e-12


def build_grid_summary(
    points: DataFrame,
    capacity: int,
    by: Sequence[str] = (),
    previous_summary: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each group's points on the finest grid with at most ``capacity`` non-empty cells.

    Each row is a cell of width ``2**level``, with its first point and total weight. The result is
    independent of row order, partitioning and batching. It is best suited to low-dimensional data,
    where the grid can be made as fine as needed.

    Args:
        previous_summary: An existing summary of other points to merge into the result.
    """
    require_at_least(1, capacity=capacity)
    spark, by = points.sparkSession, list(by)
    block_rows = get_limits(spark, get_dimension(points)).block_rows
    entries = points.select(
        *by,
        "point_id",
        "coords",
        col("weight").cast("long"),
        lit(FINEST_LEVEL).alias("level"),
    )
    schema = entries.schema.toNullable()

    def merge_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by("point_id")
        first_indices, weights, level = finest_cells(
            get_axes(block),
            block["weight"].to_numpy(),
            capacity,
            pc.max(block["level"]).as_py(),
        )
        levels = np.full(len(first_indices), level, np.int32)
        return with_columns(block.take(first_indices), weight=weights, level=levels)

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in blocks_of(batches, block_rows):
            # Flush on overflow, which requires many groups; a later stage merges the partial cells.
            if sum(cells.num_rows for cells in buffer) > max(capacity, block_rows):
                yield from pa.concat_tables(buffer).to_batches()
                buffer = []
            new_rows = with_columns(block.select(schema.names))
            block = pa.concat_tables([*buffer, new_rows]).combine_chunks()
            buffer = [
                merge_cells(block.take(indices))
                for indices in group_row_indices(block, by)
            ]
        for cells in buffer:
            yield from cells.to_batches()

    def merge_by_bucket(cells: DataFrame, num_buckets: int) -> DataFrame:
        bucketed = cells.withColumn(
            "_part", pmod(xxhash64("point_id"), lit(num_buckets))
        )
        return bucketed.groupBy(*by, "_part").applyInArrow(merge_blocks, schema)

    merged = entries.mapInArrow(merge_blocks, schema)
    if (num_buckets := task_count(spark) // _MERGE_FAN_IN) > 1:
        merged = merge_by_bucket(merged, num_buckets)
    return merge_by_bucket(
        merged if previous_summary is None else merged.unionByName(previous_summary), 1
    )


def cell_distance_bound(dimension: int) -> Column:
    """Return an upper bound on the distance from a point to its grid cell's representative."""
    return math.sqrt(dimension) * F.pow(lit(2.0), col("level"))


def extend_net(net: DataFrame, points: DataFrame, capacity: int) -> DataFrame:
    """Add points to a summary of at most ``capacity`` representatives, in any dimension.

    New points are reduced to ``capacity // 2`` candidates, first per block and then globally. Each
    candidate is merged into the nearest representative within ``spacing``, or becomes a new one.
    If capacity is exceeded, the representatives are compacted to ``capacity // 2`` and the spacing
    is set to twice the maximum displacement. Displacements therefore at least double each time, so
    all earlier ones sum to less than the latest. This is the doubling algorithm of Charikar,
    Chekuri, Feder and Motwani (1997).

    ``reach`` bounds the distance from a representative to the points it represents. It stays
    within 8 times the smallest radius at which ``capacity // 2`` centers cover all points.
    """
    require_at_least(2, capacity=capacity)
    half_capacity = capacity // 2
    local_coreset = partition_local_coreset(points, half_capacity)
    coreset_size, max_reach = local_coreset.agg(count("*"), F.max("reach")).first()
    candidates = farthest_first(
        local_coreset, half_capacity, max_group_rows=coreset_size
    )
    new_entries = candidates.select(
        "point_id",
        "coords",
        "weight",
        (col("reach") + (max_reach or 0.0)).alias("reach"),
    )

    def aggregate_by_representative(
        entries: pa.Table, traversal: Traversal
    ) -> pa.Table:
        reach = (entries["reach"].to_numpy() + traversal.gaps) * _ROUND_UP
        return with_columns(
            entries.take(traversal.picks),
            weight=traversal.fold(np.add, entries["weight"].to_numpy()),
            reach=traversal.fold(np.maximum, reach),
        )

    def merge_entries(entries: pa.Table) -> pa.Table:
        # Existing representatives sort before new entries, whose spacing is null.
        entries = entries.sort_by([("spacing", "ascending"), ("point_id", "ascending")])
        spacing = entries["spacing"][0].as_py() or 0.0
        traversal = Traversal(get_axes(entries))
        for index in range(entries.num_rows - entries["spacing"].null_count):
            traversal.pick(index)
        representatives = aggregate_by_representative(
            entries, traversal.extend(entries.num_rows, beyond=spacing)
        )
        if representatives.num_rows > capacity:
            compaction = Traversal(get_axes(representatives)).extend(half_capacity)
            representatives = aggregate_by_representative(representatives, compaction)
            spacing = 2 * compaction.gaps.max()
        return with_columns(
            representatives, spacing=np.full(representatives.num_rows, spacing)
        )

    entries = net.unionByName(new_entries, allowMissingColumns=True)
    return entries.groupBy().applyInArrow(merge_entries, NET_FIELDS)
