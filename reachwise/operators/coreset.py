"""Weighted coresets: small sets of well-separated points that represent each group.

A group that fits in one task is traversed locally. A larger group is split into blocks and
traversed in a few passes over all blocks. Both select exactly the same centers, and no task is
overloaded regardless of shard count or group skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from reachwise.errors import require_at_least
from reachwise.frames import (
    null_safe_join,
    prepare_lookup_table,
    select_schema,
    unique_names,
)
from reachwise.kernels.blocks import blocks_of, with_columns
from reachwise.kernels.traversal import picks_of
from reachwise.operators.large_groups import LOAD_FIELDS, traverse_large_groups
from reachwise.points import get_dimension
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits, task_count

_PICK_FIELDS = f"{LOAD_FIELDS}, pick_distance double"


def with_shard(points: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column derived only from the point id, independent of partitioning."""
    require_at_least(1, num_shards=num_shards)
    return points.withColumn("shard", pmod("point_id", lit(num_shards)).cast("int"))


def farthest_first(
    points: DataFrame,
    sizes: int | Sequence[int],
    by: Sequence[str] = (),
    order: str = "point_id",
    max_group_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Select centers for each group by farthest-first traversal, starting from its first point.

    The traversal stops early when no distinct position remains. Ties are broken by ``order``.

    Args:
        points: Points with an optional ``weight`` column, which defaults to 1.
        sizes: Centers per group. Multiple sizes share one traversal and give one result each.
        order: The sort column, which must be unique within each group.
        max_group_rows: A known upper bound on group size, used to skip counting the groups.
        block_rows: Maximum number of points per task, capped at the session limit.

    Returns:
        One row per group, ``size`` and center: the point, its zero-based ``center_rank``, its
        ``pick_distance`` to the earlier centers, and the total ``weight``, maximum distance
        (``reach``) and ``distance_sum`` of the points nearest to it.
    """
    if not by:
        # A literal key would be constant-folded, leaving the joins without a condition.
        single_group = points.withColumn("_all", pmod(order, lit(1)))
        centers = farthest_first(
            single_group, sizes, ["_all"], order, max_group_rows, block_rows
        )
        return centers.drop("_all")
    sizes = [sizes] if isinstance(sizes, int) else sorted(set(sizes))
    require_at_least(1, size=sizes[0])
    limits = get_limits(points.sparkSession, get_dimension(points))
    max_task_rows = min(limits.task_rows, block_rows or limits.task_rows)
    weight_cols = ["weight"] if "weight" in points.columns else []
    points = points.select(
        *unique_names(*by, order, "point_id", "coords"), *weight_cols
    )
    if max_group_rows is not None and max_group_rows <= max_task_rows:
        return _traverse_small_groups(points, sizes, by, order)

    group_sizes = points.groupBy(*by).agg(count("*").alias("_rows"))
    row_count = col("_rows")
    is_large = row_count > max_task_rows
    num_large_groups, num_large_rows, num_small_rows = group_sizes.agg(
        count_if(is_large),
        F.sum(when(is_large, row_count)),
        F.sum(when(~is_large, row_count)),
    ).first()
    num_buckets = 4 * (num_small_rows or 0) // max_task_rows
    if not num_large_groups:
        return _traverse_small_groups(points, sizes, by, order, num_buckets)

    large_groups = prepare_lookup_table(group_sizes.where(is_large), num_large_groups)
    rows_per_block = min(max_task_rows / 2, limits.block_rows)
    block_id = pmod(xxhash64(order), ceil(row_count / rows_per_block)).alias("_block")
    blocked = null_safe_join(points, large_groups, by).select(*points.columns, block_id)
    centers = traverse_large_groups(
        blocked, sizes, by, order, int(num_large_rows / rows_per_block)
    )
    if num_small_rows:
        small_groups = null_safe_join(points, large_groups, by, "anti")
        centers = centers.unionByName(
            _traverse_small_groups(small_groups, sizes, by, order, num_buckets)
        )
    return centers


def _traverse_small_groups(
    points: DataFrame,
    sizes: Sequence[int],
    by: Sequence[str],
    order: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Traverse groups that fit in one task, bucketing them to avoid a UDF call per tiny group."""
    schema = select_schema(points, points.drop("weight").columns, _PICK_FIELDS)

    def traverse_bucket(bucket: pa.Table) -> pa.Table:
        return picks_of(bucket, sizes, by, order).select(schema.names)

    num_tasks = task_count(points.sparkSession)
    bucket_id = F.hash(*by)
    if num_buckets is not None:
        num_tasks = max(num_tasks, num_buckets)
        bucket_id = pmod(bucket_id, lit(num_tasks))
    if points.select(*by).dtypes == [("shard", "int")]:
        # With few shards, hash collisions would put several in one task and leave other tasks idle.
        bucket_id = col("shard")
    bucketed = points.withColumn("_bucket", bucket_id).repartitionById(
        num_tasks, "_bucket"
    )
    return bucketed.groupBy("_bucket").applyInArrow(traverse_bucket, schema)


def with_position(centers: DataFrame) -> DataFrame:
    """Add a ``position`` column that orders centers by shard, then by selection order."""
    position = col("shard").cast("long") * col("size") + col("center_rank")
    return centers.withColumn("position", position)


def weighted_coreset(
    points: DataFrame,
    sizes: int | Sequence[int],
    num_shards: int,
    by: Sequence[str] = (),
    max_shard_rows: int | None = None,
) -> DataFrame:
    """Reduce every shard of every group with :func:`farthest_first`, and add ``position``.

    Args:
        max_shard_rows: A known upper bound on shard size, used to skip counting the shards.
    """
    sharded = with_shard(points, num_shards)
    centers = farthest_first(
        sharded, sizes, [*by, "shard"], max_group_rows=max_shard_rows
    )
    return with_position(centers)


def multilevel_coreset(
    points: DataFrame, size: int, num_shards: int, fan_in: int
) -> DataFrame:
    """Build a coreset per shard, then merge and reduce ``fan_in`` at a time until one remains."""
    require_at_least(2, fan_in=fan_in)
    centers = weighted_coreset(points, size, num_shards)
    while num_shards > 1:
        merged = centers.withColumn("shard", floor(col("shard") / fan_in).cast("int"))
        centers = farthest_first(
            merged, size, ["shard"], "position", max_group_rows=fan_in * size
        )
        centers = with_position(centers)
        num_shards = -(-num_shards // fan_in)
    return centers


def partition_local_coreset(points: DataFrame, size: int) -> DataFrame:
    """Like :func:`weighted_coreset`, but use the existing partitions to avoid a shuffle.

    Each shard is a bounded block of consecutive rows from one partition. The result depends on the
    physical layout, so it is computed once and checkpointed.
    """
    require_at_least(1, size=size)
    block_rows = get_limits(points.sparkSession, get_dimension(points)).task_rows
    points = points.select("point_id", "coords")
    schema = select_schema(points, points.columns, f"{_PICK_FIELDS}, position bigint")

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = TaskContext.get().partitionId() << 32
        for block in blocks_of(batches, block_rows):
            centers = picks_of(block, [size])
            positions = offset + np.arange(centers.num_rows)
            offset += centers.num_rows
            yield from with_columns(centers, position=positions).select(
                schema.names
            ).to_batches()

    return checkpoint(points.mapInArrow(reduce_partition, schema))


def traversal_radii(points: DataFrame, k: int) -> DataFrame:
    """Traverse the whole table and return the covering ``radius`` of its first 1 to k centers."""
    require_at_least(1, k=k)
    spark = points.sparkSession
    # With only one group, split it well below the task limit to keep all cores busy.
    block_rows = max(1, get_limits(spark, get_dimension(points)).task_rows // 8)
    centers = farthest_first(
        with_shard(points, 1), k + 1, ["shard"], block_rows=block_rows
    )
    next_distance = lead("pick_distance", default=0.0)
    radius = next_distance.over(
        Window.partitionBy("shard").orderBy("center_rank")
    ).alias("radius")
    return centers.select("center_rank", "point_id", "coords", radius).where(
        col("center_rank") < k
    )
