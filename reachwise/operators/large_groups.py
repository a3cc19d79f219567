"""Exact farthest-first traversal of groups that are too large for one task.

Selecting one center per pass over the data would take hundreds of passes. Instead, a *draft* of the
whole traversal is computed from a bounded candidate pool and refined until it converges: in each
pass, every block of a group proposes its farthest points for every step of the draft, and the top
candidates are merged with the draft into a new pool. If traversing that pool gives the same draft,
every center is the farthest point of the whole group at its step. Otherwise at least one more
center is now correct. In practice the draft converges in a few passes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from reachwise.frames import null_safe_join, select_schema, union_all
from reachwise.kernels.blocks import get_axes, pack, unpack, get_weights, with_columns
from reachwise.kernels.neighbours import distances_from
from reachwise.kernels.traversal import Traversal, picks_of
from reachwise.operators.ranking import top_n_per_group
from reachwise.scratch import cached, checkpoint
from reachwise.settings import get_limits, task_count

LOAD_FIELDS = (
    "size int, center_rank int, weight bigint, reach double, distance_sum double"
)

# Points nearly as far as a draft center are likely to be selected once an earlier one is corrected.
# Including some of them as candidates saves passes; the result does not depend on these values.
_NEAR_MISS = 0.95
_OFFERS_PER_STEP = 128
_POOL_PER_STEP = 1000


def traverse_large_groups(
    points: DataFrame,
    sizes: Sequence[int],
    by: Sequence[str],
    order: str,
    num_blocks: int,
) -> DataFrame:
    """Return the weighted centers of groups whose points are partitioned by a ``_block`` column.

    The points are shuffled once, into one packed row per block, and every pass reads those cached
    rows in place.
    """
    point_columns = [
        name for name in points.columns if name not in ("weight", "_block")
    ]

    def pack_block(block: pa.Table) -> pa.Table:
        packed = pack(block.drop_columns("_block").sort_by(order))
        return with_columns(block.select([*by, "_block"]).slice(0, 1), points=[packed])

    num_partitions = max(task_count(points.sparkSession), num_blocks // 4)
    grouped = points.repartition(num_partitions, *by, "_block").groupBy(*by, "_block")
    packed = grouped.applyInArrow(
        pack_block, select_schema(points, [*by, "_block"], "points binary")
    )
    with cached(packed) as blocks:
        draft = points.select(*point_columns, lit(0).alias("center_rank")).limit(0)
        pending_blocks = blocks.withColumn("draft", array().cast("array<int>"))
        converged, num_converged = [], 0
        while True:
            draft = checkpoint(
                _update_draft(
                    draft, pending_blocks, sizes[-1], by, order, point_columns
                )
            )
            counts = dict(draft.groupBy("_settled").count().collect())
            if True in counts:
                converged.append(draft.where("_settled").drop("_settled"))
                num_converged += counts[True]
            if False not in counts:
                break
            draft = draft.where(~col("_settled"))
            pending_blocks = _with_draft(blocks, draft, counts[False], by)
        centers = union_all(converged)
        center_stats = _compute_pick_stats(
            _with_draft(blocks, centers, num_converged, by), sizes, by
        )
        return checkpoint(null_safe_join(centers, center_stats, [*by, "center_rank"]))


def _with_draft(
    blocks: DataFrame, centers: DataFrame, num_centers: int, by: Sequence[str]
) -> DataFrame:
    """Join each block with its group's centers, collected into the array column ``draft``."""
    sorted_centers = sort_array(
        collect_list(struct("center_rank", "pick_distance", "coords"))
    )
    drafts = centers.groupBy(*by).agg(sorted_centers.alias("draft"))
    if num_centers <= get_limits(blocks.sparkSession).broadcast_rows:
        return null_safe_join(blocks, broadcast(drafts), by)
    # Salt the join key so that the blocks of one large group do not all land in one task.
    num_salts = task_count(blocks.sparkSession)
    drafts = drafts.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
    return null_safe_join(
        blocks.withColumn("_salt", col("_block") % num_salts), drafts, [*by, "_salt"]
    )


def _propose_candidates(block: pa.Table, draft: list[dict], size: int) -> pa.Table:
    """Return, per draft step, the farthest point if it ties or beats the draft, plus near misses."""
    axes = get_axes(block)
    if not draft:
        traversal = Traversal(axes).extend(size)
        steps = np.arange(len(traversal.picks))
        return with_columns(
            block.take(traversal.picks), _step=steps, _gap=traversal.pick_distances
        )

    # Pad a draft that ran out of distinct positions with distance 0, which any other point exceeds.
    draft = draft + [{**draft[-1], "pick_distance": 0.0}] * (size - len(draft))
    rows = np.arange(block.num_rows)
    min_dists = np.full(block.num_rows, np.inf)
    is_proposed = np.zeros(block.num_rows, bool)
    candidates = [(rows[:0], rows[:0], min_dists[:0])]
    for step, (previous, center) in enumerate(pairwise(draft), start=1):
        np.minimum(min_dists, distances_from(axes, previous["coords"]), out=min_dists)
        eligible = np.flatnonzero(
            (min_dists >= _NEAR_MISS * center["pick_distance"]) & (min_dists > 0)
        )
        if len(eligible):
            farthest = eligible[min_dists[eligible].argmax()]
            selected = eligible[~is_proposed[rows[eligible]]]
            if len(selected) > _OFFERS_PER_STEP:
                selected = selected[
                    np.argpartition(-min_dists[selected], _OFFERS_PER_STEP)[
                        :_OFFERS_PER_STEP
                    ]
                ]
            if min_dists[farthest] >= center["pick_distance"]:
                selected = np.union1d(selected, farthest)
            is_proposed[rows[selected]] = True
            candidates.append(
                (rows[selected], np.full(len(selected), step), min_dists[selected])
            )
            if min_dists[farthest] > center["pick_distance"]:
                # The draft is wrong here. Treat this point as selected to expose later errors too.
                np.minimum(
                    min_dists, distances_from(axes, axes[:, farthest]), out=min_dists
                )
        is_active = min_dists >= _NEAR_MISS * draft[-1]["pick_distance"]
        if 4 * np.count_nonzero(is_active) < 3 * len(rows):
            rows = rows[is_active]
            min_dists = min_dists[is_active]
            axes = axes.compress(is_active, axis=1)
    selected, steps, distances = map(np.concatenate, zip(*candidates))
    return with_columns(block.take(selected), _step=steps, _gap=distances)


def _update_draft(
    draft: DataFrame,
    blocks: DataFrame,
    size: int,
    by: Sequence[str],
    order: str,
    point_columns: Sequence[str],
) -> DataFrame:
    """Return the next draft, with ``_settled`` true for groups whose draft did not change."""
    schema = select_schema(
        draft, point_columns, "center_rank int, pick_distance double, _settled boolean"
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, centers in zip(batch["points"], batch["draft"].to_pylist()):
                candidates = _propose_candidates(unpack(packed), centers, size)
                yield from candidates.select(
                    [*point_columns, "_step", "_gap"]
                ).to_batches()

    def traverse_pool(pool: pa.Table) -> pa.Table:
        # A draft center sorts before the duplicate of it that its block proposed.
        centers = picks_of(
            pool.sort_by([(order, "ascending"), ("_before", "ascending")]), [size]
        )
        is_converged = centers["_before"].equals(centers["center_rank"])
        return with_columns(centers, _settled=[is_converged] * centers.num_rows).select(
            schema.names
        )

    candidates = blocks.mapInArrow(
        generate_candidates,
        select_schema(draft, point_columns, "_step bigint, _gap double"),
    )
    max_per_step = min(
        _POOL_PER_STEP, max(1, get_limits(candidates.sparkSession).task_rows // size)
    )
    top_candidates = top_n_per_group(
        candidates, max_per_step, order, highest="_gap", by=[*by, "_step"]
    )
    pool = draft.select(
        *point_columns, col("center_rank").alias("_before")
    ).unionByName(top_candidates.select(*point_columns), allowMissingColumns=True)
    repartitioned = pool.repartition(task_count(pool.sparkSession), *by)
    return repartitioned.groupBy(*by).applyInArrow(traverse_pool, schema)


def _compute_pick_stats(
    blocks: DataFrame, sizes: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Aggregate the weights and distances of the points nearest to each center, per coreset size."""

    def compute_block_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, centers in zip(
                map(unpack, batch["points"]), batch["draft"].to_pylist()
            ):
                traversal = Traversal(get_axes(block))
                weights = get_weights(block)
                for previous_size, size in zip([0, *sizes], sizes):
                    for center in centers[previous_size:size]:
                        traversal.attract(center["coords"])
                    keys = block.select(by).take([0] * len(centers[:size]))
                    yield from with_columns(
                        keys, **traversal.loads(weights, size)
                    ).to_batches()

    return (
        blocks.mapInArrow(compute_block_stats, select_schema(blocks, by, LOAD_FIELDS))
        .groupBy(*by, "size", "center_rank")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("reach").alias("reach"),
            F.sum("distance_sum").alias("distance_sum"),
        )
    )
