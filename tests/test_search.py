"""Test the greedy cover and radius searches with single-task and distributed execution."""

import itertools
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from reachwise.errors import InputError
from reachwise.operators import kcenter, radii, search
from tests import brute_force as slow
from tests.brute_force import Points, make_lattice_points
from tests.support import (
    assert_same_rows,
    count_jobs,
    make_points_df,
    collect_dicts,
    override_limits,
)


def summarise_clustering(clustering):
    center_ids = [
        row.point_id for row in clustering.centers.orderBy("center_rank").collect()
    ]
    return (
        center_ids,
        clustering.initial_guess,
        clustering.final_guess,
        clustering.num_guesses,
    )


def brute_force_optimum(points, k, z):
    center_sets = itertools.combinations(points.coords, k)
    return min(slow.objective(points, np.array(centers), z) for centers in center_sets)


@pytest.mark.parametrize(
    ("points", "k", "z", "expected"),
    [
        pytest.param(
            Points.of([0, 1, 100, 200], weights=[10, 10, 1, 5]),
            *(2, 1, ([0, 3], 0.5, 0.5, 1)),
            id="weights stay with their points",
        ),
        pytest.param(
            Points.of([0, 0, 10, 20]), 1, 1, ([0], 0, 5, 2), id="a failed radius of 0"
        ),
        pytest.param(
            Points.of([4, 4, 4, 9]), 1, 1, ([0], 0, 0, 1), id="an accepted radius of 0"
        ),
        pytest.param(
            Points.of([0, 2, 3]), 1, 0, ([1], 1, 1, 1), id="the ball's boundary counts"
        ),
        pytest.param(
            Points.of([0, 2, -3]),
            1,
            0,
            ([0], 1, 1, 1),
            id="the cover's boundary counts",
        ),
        pytest.param(Points.of([7]), 3, 0, ([0], 0, 0, 1), id="a single point"),
        pytest.param(
            Points.of([0, 2, 4]), 3, 0, ([0, 2], 1, 1, 1), id="fewer than k centers"
        ),
    ],
)
def test_weighted_kcenter_matches_worked_examples(
    spark, any_plan, points, k, z, expected
):
    assert (
        summarise_clustering(
            kcenter.weighted_kcenter(make_points_df(spark, points), k, z)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("radius", "alpha", "k"), [(0, 0, 5), (0.25, 0, 25), (0.25, 1, 9), (3, 0, 99)]
)
def test_greedy_cover(spark, any_plan, radius, alpha, k):
    points = make_lattice_points(1, 250, max_weight=3)
    cover = slow.cover(points, k, radius, alpha)
    expected = [
        {
            "center_rank": rank,
            "point_id": i,
            "ball_weight": weight,
            "uncovered_weight": uncovered,
        }
        for rank, (i, weight, uncovered) in enumerate(
            zip(cover.centers.ids, *cover[2:])
        )
    ]
    result = search.greedy_cover(make_points_df(spark, points), k, radius, alpha)
    assert_same_rows(result.drop("coords"), expected)


def test_greedy_cover_is_empty_when_all_weights_are_zero(spark, any_plan):
    points_df = make_points_df(spark, Points.of([1, 2, 3], weights=[0, 0, 0]))
    assert search.greedy_cover(points_df, 2, 1).isEmpty()


@pytest.mark.parametrize(("dimension", "alpha"), [(2, 0), (7, 2)])
def test_doubling_search(spark, any_plan, dimension, alpha):
    points = make_lattice_points(2, 200, dimension, max_weight=4)
    guesses = slow.search(points, 4, 12, alpha)
    first, last = guesses[0], guesses[-1]
    expected = (last.centers.ids.tolist(), first.radius, last.radius, len(guesses))
    assert (
        summarise_clustering(
            kcenter.weighted_kcenter(make_points_df(spark, points), 4, 12, alpha)
        )
        == expected
    )


@pytest.mark.parametrize(
    "solver_rows", [100, 2], ids=["one large group", "many large groups"]
)
def test_skewed_groups_respect_solver_row_limit(spark, solver_rows):
    points = make_lattice_points(3, 300, max_weight=2)
    team_col = when(col("point_id") % 20 < 6, col("point_id") % 20)
    team_masks = {key: points.ids % 20 == key for key in range(6)} | {
        None: points.ids % 20 >= 6
    }
    columns = [
        "team",
        "center_rank",
        "point_id",
        "final_guess",
        "num_guesses",
        "uncovered_weight",
    ]
    expected = [
        {name: row[name] for name in columns}
        for key, mask in team_masks.items()
        for row in slow.build_center_rows(
            slow.search(points.take(mask), 3, 5, 0), team=key
        )
    ]
    original_block_problem = search.BlockProblem

    def make_bounded_problem(block, order):
        if block.num_rows > solver_rows:
            raise MemoryError(block.num_rows)
        return original_block_problem(block, order)

    row_limit_patch = mock.patch.object(search, "BlockProblem", make_bounded_problem)
    with override_limits(
        spark, solver_rows=solver_rows, task_rows=100
    ), row_limit_patch:
        teams_df = make_points_df(spark, points).withColumn("team", team_col)
        assert_same_rows(
            kcenter.kcenter_per_group(teams_df, ["team"], 3, 5).select(columns),
            expected,
        )


def test_job_count_does_not_scale_with_number_of_large_groups(spark):
    points_df = make_points_df(spark, Points.of([0, 0, 1, 10, 11, 50]))

    def count_jobs_for(num_teams):
        teams_df = points_df.withColumn(
            "team", explode(sequence(lit(1), lit(num_teams)))
        )
        return count_jobs(
            spark, lambda: kcenter.kcenter_per_group(teams_df, ["team"], 2, 1).count()
        )

    with override_limits(spark, solver_rows=2):
        assert count_jobs_for(24) < 1.2 * count_jobs_for(2)


def test_multi_level_tiling_preserves_per_group_parameters(spark):
    points_df = make_points_df(spark, make_lattice_points(6, 200, max_weight=2))
    teams_df = points_df.withColumn("team", col("point_id") % 5)
    params = {
        "k": col("team") % 2 + 1,
        "z": col("team") + 8,
        "alpha": col("team"),
        "only": 2,
    }
    expected = collect_dicts(search.solve(teams_df, radii.doubling, ["team"], **params))
    with override_limits(
        spark, solver_rows=2, task_rows=10, tile_rows=6, broadcast_rows=1
    ):
        assert_same_rows(
            search.solve(teams_df, radii.doubling, ["team"], **params), expected
        )


def test_two_round_result_is_independent_of_plan_and_partitioning(spark, any_plan):
    points = make_lattice_points(4, 400)
    guesses = slow.two_round(points, 3, 6, 4)
    clustering = kcenter.two_round_kcenter(
        make_points_df(spark, points).repartition(5), 3, 6, 4
    )
    assert summarise_clustering(clustering)[0] == guesses[-1].centers.ids.tolist()
    assert (clustering.num_guesses, clustering.total_weight) == (
        len(guesses),
        points.size,
    )


@pytest.mark.parametrize("seed", range(3))
def test_objectives_satisfy_approximation_bounds(spark, seed):
    points = Points.of(np.random.default_rng(seed).standard_cauchy((24, 2)))
    df = make_points_df(spark, points)
    optimum = brute_force_optimum(points, 3, 2)
    assert kcenter.direct_kcenter(df, 3, 2).objective(df, 2) <= 6 * optimum
    assert kcenter.kcenter_on_grid(df, 3, 2, factor=4).objective(df, 2) <= 4 * optimum
    assert (
        kcenter.two_round_partition_local(df, 3, 2)[0].objective(df, 2) <= 24 * optimum
    )


def test_search_uses_full_coreset_when_it_exceeds_solver_row_limit(spark):
    points = make_lattice_points(5, 2000)
    df = make_points_df(spark, points)
    with override_limits(spark, task_rows=100):
        single_task_result, _ = kcenter.two_round_partition_local(df, 2, 1)
    with override_limits(spark, task_rows=100, solver_rows=20):
        clustering, num_shards = kcenter.two_round_partition_local(df, 2, 1)
    assert (
        summarise_clustering(clustering) == summarise_clustering(single_task_result)
        and clustering.initial_guess == 0
    )
    assert num_shards >= 20 and clustering.solver_points == 4 * num_shards
    assert clustering.total_weight == points.size
    lower_bound = slow.half_min_distance(
        slow.farthest_first_traversal(points, 4).coords
    )
    assert clustering.objective(df, 1) <= 24 * lower_bound


def test_objective_is_zero_when_optimum_is_zero(spark):
    df = make_points_df(spark, Points.of([0.0] * 30 + [0.001] * 30 + [0.0005, 90.0]))
    assert kcenter.kcenter_on_grid(df, 2, 2).objective(df, 2) == 0
    assert (
        kcenter.two_round_partition_local(df.coalesce(1), 2, 2)[0].objective(df, 2) == 0
    )


@pytest.mark.parametrize(
    "run",
    [
        lambda points: kcenter.weighted_kcenter(points, 0, 1),
        lambda points: kcenter.weighted_kcenter(points, 1, -1),
        lambda points: kcenter.weighted_kcenter(points, 1, 1, alpha=-1),
        lambda points: kcenter.weighted_kcenter(points, 1, 9),
        lambda points: kcenter.direct_kcenter(points, 1, 3),
        lambda points: kcenter.direct_kcenter(points.limit(0), 1, 0),
        lambda points: kcenter.two_round_kcenter(points, 1, 1, 0),
        lambda points: kcenter.two_round_kcenter(points, 1, 3, 2),
        lambda points: kcenter.two_round_partition_local(points, 1, 3),
        lambda points: kcenter.kcenter_on_grid(points.limit(0), 1, 0),
        lambda points: search.greedy_cover(points, 1, float("nan")),
    ],
)
def test_invalid_arguments_raise_input_error(spark, run):
    with pytest.raises(InputError):
        run(make_points_df(spark, Points.of([1, 2, 3], weights=[3, 3, 3])))
