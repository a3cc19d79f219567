"""Radius searches of many large groups, which all advance in the same Spark jobs.

A search depends only on the answers that its problem gives. Each group is therefore one row that
records its answers so far. A task replays the search on that row until it asks something new, and
the questions of all groups are then answered together. The number of jobs follows the longest
search, not the number of groups, and nothing passes through the submitting machine.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from reachwise.frames import prepare_lookup_table, union_all
from reachwise.kernels.blocks import get_axes
from reachwise.kernels.cells import is_cover_infeasible
from reachwise.kernels.greedy import SUMMARY_CELLS, BlockProblem, CenterChoice
from reachwise.kernels.neighbours import distances_from
from reachwise.operators.radii import CoverProblem
from reachwise.operators.ranking import top_n_per_group
from reachwise.operators.summaries import build_grid_summary
from reachwise.operators.tiles import Tiles, range_sums, tile_points
from reachwise.points import axis_names, merge_duplicate_points, get_dimension
from reachwise.scratch import checkpoint
from reachwise.settings import get_limits

_REQUEST_SCHEMA = (
    "count bigint, of_positions boolean, k bigint, ball double, reach double"
)
_MIN_DISTANCES_TYPE = (
    "array<struct<count: bigint, of_positions: boolean, distance: double>>"
)
_CHOICES_TYPE = (
    "array<struct<ball: double, reach: double, turn: int,"
    " point_id: bigint, ball_weight: bigint, uncovered_weight: bigint>>"
)


class _MissingResult(Exception):
    """Raised when a search requests a result not yet cached in its group's state row."""


class _ReplayProblem:
    """A search problem backed only by a group's grid summary and cached results."""

    covers_at_once = 1

    def __init__(self, row: Mapping[str, Any]):
        self.row = row
        self.num_points = row["num_points"]
        self.total_weight = row["total_weight"]

    def closest_pair(self, count: int, distinct: bool) -> float:
        for entry in self.row["gaps"]:
            if (entry["count"], entry["of_positions"]) == (count, distinct):
                return entry["distance"]
        raise _MissingResult({"count": count, "of_positions": distinct})

    def is_hopeless(self, k: int, z: int, cover_radius: float) -> bool:
        coords, weights, levels = zip(*(cell.values() for cell in self.row["outline"]))
        return is_cover_infeasible(
            np.array(coords).T, np.array(weights), levels[0], k, z, cover_radius
        )

    def cover(
        self, k: int, ball_radius: float, cover_radius: float
    ) -> list[CenterChoice]:
        if not self.total_weight:
            return []
        cached_choices = (tuple(choice.values()) for choice in self.row["choices"])
        if matches := sorted(
            choice
            for choice in cached_choices
            if choice[:2] == (ball_radius, cover_radius)
        ):
            return [CenterChoice(*choice[3:]) for choice in matches]
        raise _MissingResult({"k": k, "ball": ball_radius, "reach": cover_radius})

    def covers(
        self, k: int, radii: Sequence[tuple[float, float]]
    ) -> list[list[CenterChoice]]:
        return [self.cover(k, *pair) for pair in radii]


def search_per_group(
    points: DataFrame,
    param_cols: Sequence[str],
    search: Callable[[CoverProblem, Mapping[str, Any]], list[dict]],
    result_schema: StructType,
) -> DataFrame:
    """Run ``search`` on each group and return the result rows with their ``group``.

    Args:
        points: Weighted points with an integer ``group`` column.
        param_cols: Columns that are constant within a group. Their values are passed to ``search``.
    """
    with_copies = points.withColumn("copies", lit(1))
    positions = checkpoint(
        merge_duplicate_points(
            with_copies, ["group", *param_cols], ["weight", "copies"]
        )
    )
    tiles = tile_points(
        positions, positions.count(), get_dimension(points), ["weight"], True
    )
    totals = positions.groupBy("group", *param_cols).agg(
        F.sum("copies").alias("num_points"), F.sum("weight").alias("total_weight")
    )
    summary_agg = sort_array(collect_list(struct("coords", "weight", "level"))).alias(
        "outline"
    )
    summaries = (
        build_grid_summary(positions, SUMMARY_CELLS, ["group"])
        .groupBy("group")
        .agg(summary_agg)
    )
    empty_cache = {
        "gaps": array().cast(_MIN_DISTANCES_TYPE),
        "choices": array().cast(_CHOICES_TYPE),
    }
    states = totals.join(summaries, "group").withColumns(empty_cache)
    finished = []
    while True:
        replayed = checkpoint(_replay_searches(states, search, result_schema))
        finished.append(replayed.select("group", inline("results")))
        pending = replayed.select("group", "question.*")
        max_points, max_centers = pending.agg(F.max("count"), F.max("k")).first()
        if not (max_points or max_centers):
            return union_all(finished)
        states = replayed.where(col("question").isNotNull()).drop("question", "results")
        if max_points:
            requests = pending.select("group", "count", "of_positions").dropna()
            states = _append_results(
                states,
                "gaps",
                _closest_pair_distances(points, positions, requests, max_points),
            )
        if max_centers:
            requests = pending.select("group", "k", "ball", "reach").dropna()
            states = _append_results(
                states, "choices", _compute_greedy_covers(tiles, requests, max_centers)
            )


def _replay_searches(
    states: DataFrame, search: Callable, result_schema: StructType
) -> DataFrame:
    output_types = {
        "question": StructType.fromDDL(_REQUEST_SCHEMA),
        "results": ArrayType(result_schema),
    }
    arrow_types = {name: to_arrow_type(dtype) for name, dtype in output_types.items()}

    def replay_row(row: Mapping[str, Any]) -> dict:
        try:
            return {"results": search(_ReplayProblem(row), row)}
        except _MissingResult as exc:
            return {"question": exc.args[0]}

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = [
                replay_row(batch.slice(i, 1).to_pylist()[0])
                for i in range(batch.num_rows)
            ]
            for name, dtype in arrow_types.items():
                batch = batch.append_column(
                    name, pa.array([output.get(name) for output in outputs], dtype)
                )
            yield batch

    fields = [
        *states.schema,
        *(StructField(name, dtype) for name, dtype in output_types.items()),
    ]
    return states.mapInArrow(replay_batches, StructType(fields).toNullable())


def _append_results(states: DataFrame, cache_col: str, results: DataFrame) -> DataFrame:
    result_struct = struct(*results.drop("group").columns)
    new_results = results.groupBy("group").agg(collect_list(result_struct).alias("new"))
    combined = concat(cache_col, coalesce("new", array()))
    return (
        states.join(new_results, "group", "left")
        .withColumn(cache_col, combined)
        .drop("new")
    )


def _closest_pair_distances(
    points: DataFrame, positions: DataFrame, requests: DataFrame, max_points: int
) -> DataFrame:
    """Return the closest-pair distance among each request's first ``count`` points or positions."""
    requests, columns = prepare_lookup_table(requests), ("group", "point_id", "coords")
    sources = union_all(
        source.select(*columns).join(
            requests.where(col("of_positions") == distinct), "group"
        )
        for source, distinct in ((points, False), (positions, True))
    )
    first_points = top_n_per_group(sources, max_points, "point_id", by=["group"]).where(
        "place <= count"
    )
    # If the points do not fit in one task, hash them into buckets and compare every bucket pair.
    num_buckets = -(
        -2
        * max_points
        // get_limits(points.sparkSession, get_dimension(points)).task_rows
    )
    bucket = pmod(xxhash64("point_id"), num_buckets)
    all_buckets = sequence(lit(0), lit(num_buckets - 1))
    pair_ids = transform(
        all_buckets, lambda n: least(bucket, n) * num_buckets + greatest(bucket, n)
    )

    def compute_min_distance(block: pa.Table) -> pa.Table:
        distance = BlockProblem(block, "point_id").closest_pair(
            block.num_rows, distinct=False
        )
        return pa.table({"group": block["group"][:1], "distance": [distance]})[
            : block.num_rows - 1
        ]

    bucket_pairs = first_points.select(
        *columns, explode(pair_ids).alias("meeting")
    ).groupBy("group", "meeting")
    distances = bucket_pairs.applyInArrow(
        compute_min_distance, "group bigint, distance double"
    )
    min_distance = coalesce(F.min("distance"), lit(0.0)).alias("distance")
    return (
        requests.join(distances, "group", "left")
        .groupBy(*requests.columns)
        .agg(min_distance)
    )


def _compute_greedy_covers(
    tiles: Tiles, requests: DataFrame, max_centers: int
) -> DataFrame:
    """Compute the greedy cover for each request, selecting one center per group in each pass."""
    uncovered = tiles
    axis_cols = axis_names(tiles.dimension)
    choices = []
    sort_key = struct((-col("weight")).alias("lack"), "point_id", *axis_cols)
    for rank in range(max_centers):
        candidates = replace(
            tiles, rows=tiles.rows.join(prepare_lookup_table(requests), "group")
        )
        scores = range_sums(candidates, uncovered, col("ball")).groupBy("group")
        best = scores.agg(F.min(sort_key).alias("best")).select("group", "best.*")
        centers = prepare_lookup_table(best.join(requests, "group"))
        uncovered = replace(
            uncovered, rows=uncovered.rows.join(centers, "group")
        ).where(
            lambda block, cover_radius, *center: distances_from(get_axes(block), center)
            > cover_radius,
            "reach",
            *axis_cols,
        )
        uncovered_weights = uncovered.rows.groupBy("group").agg(
            F.sum("weight").alias("uncovered_weight")
        )
        new_choices = checkpoint(
            centers.join(uncovered_weights, "group", "left").fillna(
                0, ["uncovered_weight"]
            )
        )
        choice_cols = (
            lit(rank).alias("turn"),
            "point_id",
            (-col("lack")).alias("ball_weight"),
        )
        choices.append(
            new_choices.select(
                "group", "ball", "reach", *choice_cols, "uncovered_weight"
            )
        )
        unfinished = (col("uncovered_weight") > 0) & (col("k") > rank + 1)
        requests = new_choices.where(unfinished).select(*requests.columns)
        if requests.isEmpty():
            break
    return union_all(choices)
