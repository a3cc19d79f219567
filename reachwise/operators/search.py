"""Run a radius search on a DataFrame of weighted points, either globally or per group.

Groups are counted first. Small groups are solved in parallel, each within a single task. All
larger groups are solved together by distributed Spark jobs that use the whole cluster.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachwise.errors import require_at_least
from reachwise.frames import (
    null_safe_join,
    create_local_dataframe,
    prepare_lookup_table,
    select_schema,
    unique_names,
)
from reachwise.functions.geometry import euclidean_distance
from reachwise.kernels.blocks import blocks_of, first_points_and_positions
from reachwise.kernels.greedy import BlockProblem
from reachwise.operators.cover import DistributedProblem
from reachwise.operators.grouped_search import search_per_group
from reachwise.operators.radii import CoverProblem, RadiusSearch, at_radius
from reachwise.operators.ranking import merge_salt
from reachwise.points import get_dimension
from reachwise.scratch import stage
from reachwise.settings import get_limits, task_count

_RESULT_FIELDS = (
    "center_rank int, ball_weight bigint, uncovered_after bigint, uncovered_weight bigint,"
    " guess_no int, radius double, initial_guess double, solver_points bigint, total_weight bigint"
)


def solve(
    points: DataFrame,
    search: RadiusSearch,
    by: Sequence[str] = (),
    order: str = "point_id",
    max_group_rows: int | None = None,
    **parameters: Any,
) -> DataFrame:
    """Run a radius search on each group of weighted points.

    Args:
        order: An integer sort column that is unique within each group.
        max_group_rows: A known upper bound on group size, used to skip counting the groups.
        parameters: Search arguments. Pass a Column to use a different value for each group.

    Returns:
        One row per attempt and center: the group, the point, its zero-based ``center_rank``, its
        ``ball_weight`` when selected and the remaining weight ``uncovered_after``; the attempt's
        ``guess_no``, ``radius`` and final ``uncovered_weight``; and the group's
        ``initial_guess``, ``solver_points`` and ``total_weight``.
    """
    group_params = {
        name: value for name, value in parameters.items() if isinstance(value, Column)
    }
    fixed_params = {
        name: value for name, value in parameters.items() if name not in group_params
    }
    point_columns = unique_names(*by, order, "point_id", "coords")
    param_columns = (value.alias(f"_{name}") for name, value in group_params.items())
    points = points.select(*point_columns, "weight", *param_columns)
    schema = select_schema(points, point_columns, _RESULT_FIELDS)
    solver = _Solver(search, fixed_params, tuple(group_params), order, schema)

    spark = points.sparkSession
    limits = get_limits(spark, get_dimension(points))
    if max_group_rows is not None and max_group_rows <= limits.solver_rows:
        return solver.in_tasks(points, by)
    large_groups = points.groupBy(*by).count().where(col("count") > limits.solver_rows)
    if large_groups.isEmpty():
        return solver.in_tasks(points, by)
    if not by:
        return create_local_dataframe(spark, solver.across_tasks(points), schema)
    large_groups = prepare_lookup_table(
        large_groups.select(*by, monotonically_increasing_id().alias("_group"))
    )
    small_group_points = null_safe_join(points, large_groups, by, "anti")
    return solver.in_tasks(small_group_points, by).unionByName(
        solver.together(null_safe_join(points, large_groups, by))
    )


@dataclass(frozen=True)
class _Solver:
    """A configured radius search that supports task-local and distributed execution."""

    search: RadiusSearch
    fixed: Mapping[str, Any]
    varying: Sequence[str]
    order: str
    schema: StructType

    def in_tasks(self, points: DataFrame, by: Sequence[str]) -> DataFrame:
        """Solve each group locally within a single task."""
        arrow_schema = to_arrow_schema(self.schema)

        def solve_group(block: pa.Table) -> pa.Table:
            rows = self._results(
                BlockProblem(block, self.order), block.slice(0, 1).to_pylist()[0]
            )
            is_center = np.isin(block[self.order], [row[self.order] for row in rows])
            enriched_rows = self._with_points(rows, block.filter(is_center).to_pylist())
            return pa.Table.from_pylist(enriched_rows, arrow_schema)

        partitioned = (
            points.repartition(task_count(points.sparkSession), *by) if by else points
        )
        return partitioned.groupBy(*by).applyInArrow(solve_group, self.schema)

    def across_tasks(self, group: DataFrame) -> list[dict]:
        """Solve a single group using distributed Spark jobs."""
        param_row = group.first().asDict() if self.varying else {}
        rows = self._results(DistributedProblem(group, self.order), param_row)
        centers = group.where(col(self.order).isin([row[self.order] for row in rows]))
        return self._with_points(
            rows, [center.asDict() for center in centers.collect()]
        )

    def together(self, points: DataFrame) -> DataFrame:
        """Solve all groups, identified by ``_group``, using shared Spark jobs."""
        points = stage(points, "large-groups")
        param_columns = [f"_{name}" for name in self.varying]
        key_columns = col("_group").alias("group"), col(self.order).cast("long").alias(
            "point_id"
        )
        search_input = points.select(*key_columns, "coords", "weight", *param_columns)
        result_schema = select_schema(points, [self.order], _RESULT_FIELDS)
        results = search_per_group(
            search_input, param_columns, self._results, result_schema
        )
        results = prepare_lookup_table(results.withColumnRenamed("group", "_group"))
        return points.join(results, ["_group", self.order]).select(self.schema.names)

    def _results(
        self, problem: CoverProblem, param_row: Mapping[str, Any]
    ) -> list[dict]:
        group_params = {name: param_row[f"_{name}"] for name in self.varying}
        return [
            {
                self.order: choice.order,
                "center_rank": rank,
                "ball_weight": choice.ball_weight,
                "uncovered_after": choice.uncovered_weight,
                "uncovered_weight": attempt.choices[-1].uncovered_weight,
                "guess_no": attempt.guess_no,
                "radius": attempt.radius,
                "initial_guess": attempt.initial_guess,
                "solver_points": problem.num_points,
                "total_weight": problem.total_weight,
            }
            for attempt in self.search(problem, **self.fixed, **group_params)
            for rank, choice in enumerate(attempt.choices)
        ]

    def _with_points(self, rows: list[dict], centers: list[dict]) -> list[dict]:
        centers_by_order = {center[self.order]: center for center in centers}
        return [centers_by_order[row[self.order]] | row for row in rows]


def greedy_cover(
    points: DataFrame, k: int, radius: float, alpha: float = 0
) -> DataFrame:
    """Greedily select at most k centers to cover the most weight at a fixed radius."""
    require_at_least(1, k=k)
    require_at_least(0, radius=radius, alpha=alpha)
    centers = solve(points, at_radius, k=k, radius=float(radius), alpha=alpha)
    uncovered_weight = col("uncovered_after").alias("uncovered_weight")
    return centers.select(
        "center_rank", "point_id", "coords", "ball_weight", uncovered_weight
    )


def compute_initial_radius(
    points: DataFrame, k: int, z: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the initial search radius for each group.

    ``initial_guess`` is half the minimum pairwise distance among the group's first k+z+1 points.
    ``distinct_guess`` is the same over its first distinct positions, and is used if radius 0 fails.

    A single scan keeps the first points and distinct positions per block and group. These are
    merged in two stages, so the shuffle size does not grow with the group size.
    """
    require_at_least(1, k=k)
    require_at_least(0, z=z)
    spark = points.sparkSession
    dimension = get_dimension(points)
    prefix_size = k + z + 1
    points = points.select(*by, "point_id", "coords")
    block_rows = get_limits(spark, dimension).task_rows

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, block_rows):
            yield from first_points_and_positions(block, by, prefix_size).to_batches()

    def take_prefix(values: Column) -> Column:
        return F.slice(values, 1, prefix_size)

    def half_min_distance(coords: str) -> Column:
        def min_distance_to_preceding(point: Column, index: Column) -> Column:
            preceding = F.slice(coords, lit(1), index)
            distances = transform(
                preceding, lambda other: euclidean_distance(point, other, dimension)
            )
            return array_min(distances)

        return coalesce(
            array_min(transform(coords, min_distance_to_preceding)) / 2, lit(0.0)
        )

    candidates = col("first")
    coords = col("first.coords")
    positions = take_prefix(array_distinct(coords))
    first_occurrences = transform(
        positions, lambda position: candidates[array_position(coords, position) - 1]
    )
    # Explode a one-element array to avoid recomputing the prefixes for every pair.
    prefixes = struct(take_prefix(coords).alias("points"), positions.alias("positions"))
    return (
        points.mapInArrow(select_candidates, points.schema)
        .withColumn("_salt", merge_salt(spark))
        .groupBy(*by, "_salt")
        .agg(sort_array(collect_list(struct("point_id", "coords"))).alias("first"))
        .groupBy(*by)
        .agg(
            flatten(
                collect_list(array_union(take_prefix(candidates), first_occurrences))
            ).alias("first")
        )
        .withColumn("first", sort_array(candidates))
        .select(*by, inline(array(prefixes)))
        .select(
            *by,
            half_min_distance("points").alias("initial_guess"),
            half_min_distance("positions").alias("distinct_guess"),
        )
    )
