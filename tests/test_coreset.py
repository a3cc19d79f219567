"""Test that single-task and distributed farthest-first traversals produce the same coresets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reachwise.operators import coreset
from tests import brute_force as slow
from tests.brute_force import Points, make_lattice_points
from tests.support import (
    assert_same_rows,
    make_points_df,
    collect_dicts,
    override_limits,
)


def expected_picks(points, size, **group_keys):
    centers = slow.farthest_first_traversal(points, size)
    center_distances = slow.pairwise_distances(centers.coords, centers.coords)
    labels, distances = slow.find_nearest_centers(points, centers.coords)
    return [
        {
            **group_keys,
            "size": size,
            "center_rank": rank,
            "point_id": centers.ids[rank],
            "pick_distance": center_distances[rank, :rank].min() if rank else None,
            "weight": centers.weights[rank],
            "reach": distances[labels == rank].max(),
        }
        for rank in range(centers.size)
    ]


def figures(centers):
    return centers.drop("coords", "distance_sum", "position")


@pytest.mark.parametrize("dimension", [1, 2, 7])
def test_sharded_weighted_coreset_at_multiple_sizes(spark, any_plan, dimension):
    points = make_lattice_points(1, 400, dimension, max_weight=3)
    sizes = [1, 6, 45]
    expected = [
        row
        for shard, shard_points in slow.split_into_shards(points, 3).items()
        for size in sizes
        for row in expected_picks(shard_points, size, shard=shard)
    ]
    result = coreset.weighted_coreset(make_points_df(spark, points), sizes, 3)
    assert_same_rows(figures(result), expected)


def test_farthest_first_handles_skewed_groups(spark, any_plan):
    points = make_lattice_points(2, 300)
    group_key = when(col("point_id") % 20 < 2, col("point_id") % 20)
    points_df = make_points_df(spark, points).withColumn("team", group_key)
    result = coreset.farthest_first(points_df, 8, ["team"])
    group_masks = {
        0: points.ids % 20 == 0,
        1: points.ids % 20 == 1,
        None: points.ids % 20 >= 2,
    }
    expected = [
        row
        for key, mask in group_masks.items()
        for row in expected_picks(points.take(mask), 8, team=key)
    ]
    assert_same_rows(figures(result), expected)


def test_traversal_stops_when_distinct_coordinates_are_exhausted(spark, any_plan):
    points = make_points_df(spark, Points.of([5] * 200 + [7]))
    centers = coreset.weighted_coreset(points, 4, 1).orderBy("center_rank")
    assert [(row.coords, row.weight) for row in centers.collect()] == [
        ([5], 200),
        ([7], 1),
    ]
    radii = coreset.traversal_radii(points, 4).orderBy("center_rank")
    assert [row.radius for row in radii.collect()] == [2, 0]


def test_multi_pass_refinement_matches_brute_force(spark):
    points = Points.of(np.random.default_rng(3).random((40_000, 2)))
    with override_limits(spark, task_rows=10_000):
        result = coreset.weighted_coreset(make_points_df(spark, points), 60, 1)
    assert_same_rows(figures(result), expected_picks(points, 60, shard=0))


@pytest.mark.parametrize("seed", range(2))
def test_ties_across_blocks_are_broken_by_lowest_id(spark, seed):
    points = Points.of(np.random.default_rng(seed).integers(0, 6, (400, 3)))
    with override_limits(spark, task_rows=80):
        result = coreset.farthest_first(make_points_df(spark, points), 30)
    assert_same_rows(figures(result), expected_picks(points, 30))


def test_multilevel_coreset_with_odd_shard_count(spark):
    points = make_lattice_points(4, 300)
    level = [
        slow.farthest_first_traversal(shard, 9)
        for shard in slow.split_into_shards(points, 5).values()
    ]
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        level = [
            slow.farthest_first_traversal(Points.joined(pair), 9) for pair in pairs
        ]
    result = coreset.multilevel_coreset(
        make_points_df(spark, points), 9, num_shards=5, fan_in=2
    )
    centers = result.orderBy("center_rank").select("point_id", "weight").collect()
    assert centers == list(zip(level[0].ids, level[0].weights))


def test_partition_local_coreset_covers_every_point(spark, any_plan):
    points = make_lattice_points(5, 500)
    centers = collect_dicts(
        coreset.partition_local_coreset(make_points_df(spark, points), 6)
    )
    assert sum(row["weight"] for row in centers) == points.size
    assert len({row["position"] for row in centers}) == len(centers)
    covering_radius = slow.objective(
        points, np.array([row["coords"] for row in centers]), 0
    )
    assert covering_radius <= max(row["reach"] for row in centers)
