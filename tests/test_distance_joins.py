"""Check every nearest-center and range join strategy against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from reachwise.errors import InputError
from reachwise.functions.geometry import euclidean_distance
from reachwise.operators import balls, nearest, nets
from reachwise.points import filter_valid_points, with_unit_weight
from tests import brute_force as slow
from tests.brute_force import Points, make_lattice_points
from tests.support import (
    assert_same_rows,
    make_points_df,
    collect_dicts,
    override_limits,
)


def expected_matches(points, centers):
    distances = slow.pairwise_distances(points.coords, centers.coords)
    two_nearest = np.sort(np.column_stack([distances, np.full(points.size, np.inf)]))[
        :, :2
    ]
    return [
        {
            "point_id": point_id,
            "center_id": center_id,
            "distance": first,
            "runner_up": second,
        }
        for point_id, center_id, (first, second) in zip(
            points.ids, centers.ids[distances.argmin(axis=1)], two_nearest
        )
    ]


def drop_field(rows, name):
    return [{key: value for key, value in row.items() if key != name} for row in rows]


def run_nearest_center(spark, points, centers, **options):
    input_dfs = make_points_df(spark, points), make_points_df(
        spark, centers, "center_id"
    )
    return nearest.nearest_center(*input_dfs, **options).drop("coords", "weight")


def check_ball_weights(spark, candidates, points, radius):
    result = balls.ball_weights(
        make_points_df(spark, candidates), make_points_df(spark, points), radius
    )
    weights = slow.ball_weights(candidates.coords, points, radius)
    expected = [
        {"point_id": i, "ball_weight": w} for i, w in zip(candidates.ids, weights)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("known_dimension", [7, None])
def test_distance_sums_squares_in_coordinate_order(spark, known_dimension):
    points = Points.of(np.random.default_rng(0).normal(size=(200, 7)))
    distance = euclidean_distance("coords", lit(points.coords[0]), known_dimension)
    actual = (
        make_points_df(spark, points).orderBy("point_id").select(distance).collect()
    )
    assert [value for (value,) in actual] == slow.find_nearest_centers(
        points, points.coords[:1]
    )[1].tolist()


@pytest.mark.parametrize(
    ("num_centers", "dimension"), [(1, 2), (9, 1), (60, 3), (700, 2), (5, 20)]
)
def test_nearest_center(spark, any_plan, num_centers, dimension):
    points = make_lattice_points(1, 300, dimension)
    centers = make_lattice_points(1, num_centers, dimension)
    assert_same_rows(
        run_nearest_center(spark, points, centers, runner_up=True),
        expected_matches(points, centers),
    )


def test_nearest_center_with_distant_points(spark, any_plan):
    points = make_lattice_points(2, 200)
    centers = make_lattice_points(3, 300)
    points = points._replace(coords=points.coords + 1e6)
    assert_same_rows(
        run_nearest_center(spark, points, centers),
        drop_field(expected_matches(points, centers), "runner_up"),
    )


def test_nearest_center_when_distances_overflow(spark, any_plan):
    points = Points.of([0, 1e200, -1e308, 5])
    centers = Points.of([3, 1e308, 3])
    assert_same_rows(
        run_nearest_center(spark, points, centers, runner_up=True),
        expected_matches(points, centers),
    )


def test_nearest_center_with_empty_inputs(spark, any_plan):
    points = make_lattice_points(1, 5)
    unmatched = [
        {"point_id": i, "center_id": None, "distance": None} for i in points.ids
    ]
    assert_same_rows(run_nearest_center(spark, points, points.take([])), unmatched)
    assert_same_rows(run_nearest_center(spark, points.take([]), points), [])


def test_nearest_center_rejects_dimension_mismatch(spark, any_plan):
    with pytest.raises(InputError, match="coordinates"):
        run_nearest_center(
            spark, make_lattice_points(1, 5, 2), make_lattice_points(1, 5, 3)
        ).collect()


def test_nearest_in_each_set(spark, any_plan):
    points = make_lattice_points(4, 100)
    centers = make_lattice_points(4, 12)
    plan_col = nullif(col("center_id") % 3, lit(2))
    center_sets_df = make_points_df(spark, centers, "center_id").withColumn(
        "plan", plan_col
    )
    result = nearest.nearest_in_each_set(
        make_points_df(spark, points).drop("weight"), center_sets_df, ["plan"]
    )
    expected = [
        row | {"plan": key}
        for remainder, key in enumerate([0, 1, None])
        for row in expected_matches(points, centers.take(centers.ids % 3 == remainder))
    ]
    assert_same_rows(result, drop_field(expected, "runner_up"))


def test_distances_to_all(spark, any_plan):
    points = make_lattice_points(5, 30)
    centers = make_lattice_points(6, 4)
    input_dfs = make_points_df(spark, points), make_points_df(
        spark, centers, "center_id"
    )
    expected = [
        {
            "point_id": points.ids[point_idx],
            "center_id": centers.ids[center_idx],
            "distance": distance,
        }
        for (point_idx, center_idx), distance in np.ndenumerate(
            slow.pairwise_distances(points.coords, centers.coords)
        )
    ]
    assert_same_rows(
        nearest.distances_to_all(*input_dfs).drop("coords", "weight"), expected
    )


@pytest.mark.parametrize(
    ("radius", "dimension"), [(0, 2), (1.25, 2), (12, 2), (1e9, 1), (2, 7)]
)
def test_ball_weights(spark, any_plan, radius, dimension):
    points = make_lattice_points(7, 400, dimension, max_weight=2**40)
    check_ball_weights(spark, make_lattice_points(7, 150, dimension), points, radius)


def test_ball_weights_with_empty_inputs(spark, any_plan):
    points = make_lattice_points(1, 5)
    check_ball_weights(spark, points, points.take([]), 1)
    check_ball_weights(spark, points.take([]), points, 1)


def test_joins_with_multilevel_tiling(spark):
    points = Points.of(np.random.default_rng(8).integers(0, 60, (900, 2)))
    centers = points.take(slice(0, None, 3))
    with override_limits(spark, task_rows=20, tile_rows=6, broadcast_rows=1):
        check_ball_weights(spark, centers, points, 25)
        assert_same_rows(
            run_nearest_center(spark, points, centers, runner_up=True),
            expected_matches(points, centers),
        )


@pytest.mark.parametrize("radius", [0, 0.25, 1.25, 1000])
def test_max_weight_ball_breaks_ties_by_lowest_id(spark, any_plan, radius):
    candidates = make_lattice_points(9, 120)
    points = make_lattice_points(9, 300, max_weight=2)
    weights = slow.ball_weights(candidates.coords, points, radius)
    result = balls.max_weight_ball(
        make_points_df(spark, candidates), make_points_df(spark, points), radius
    )
    expected_row = {
        "point_id": candidates.ids[weights.argmax()],
        "ball_weight": weights.max(),
    }
    assert_same_rows(result, [expected_row])


@pytest.mark.parametrize("tile_rows", [2, 100])
def test_broadcast_balls_with_invalid_points_and_duplicate_ids(spark, tile_rows):
    def make_filtered_df(rows):
        invalid_rows = [(7, None), (8, []), (9, [0.0, None]), (10, [0.0, float("nan")])]
        df = spark.createDataFrame(
            rows + invalid_rows, "point_id long, coords array<double>"
        )
        return with_unit_weight(filter_valid_points(df, 2))

    candidates = make_filtered_df(
        [(1, [0.0, 0.0]), (2, [5.0, 0.0]), (2, [5.0, 0.0]), (3, [9.0, 9.0])]
    )
    points = make_filtered_df([(1, [-0.0, 1.0])] * 30 + [(2, [5.0, 0.5])] * 20)
    with override_limits(spark, tile_rows=tile_rows):
        weights = balls.ball_weights(candidates, points, 1)
        assert sorted(weights.collect()) == [(1, 30), (2, 40), (3, 0)]
        assert balls.max_weight_ball(candidates, points, 1).collect() == [(2, 40)]
        assert balls.max_weight_ball(candidates, make_filtered_df([]), 1).collect() == [
            (1, 0)
        ]
        assert balls.max_weight_ball(make_filtered_df([]), points, 1).collect() == []


@pytest.mark.parametrize(
    ("radius", "dimension"), [(0, 2), (0.5, 1), (1.25, 2), (1, 3), (2, 5)]
)
def test_sparse_points(spark, any_plan, radius, dimension):
    points = make_lattice_points(10, 300, dimension)
    counts = slow.ball_weights(points.coords, points, radius)
    expected = [
        {"point_id": i, "ball_count": n} for i, n in zip(points.ids, counts) if n <= 4
    ]
    assert_same_rows(
        balls.sparse_points(make_points_df(spark, points), radius, 4), expected
    )


def test_approx_ball_counts_are_bounded_by_exact_counts(spark, any_plan):
    coords = np.random.default_rng(11).normal(size=(500, 2))
    points = Points.of([*coords, [1e18, 0], [1e18 + 256, 0], [-1e300, 1e300]])
    result = balls.approx_ball_counts(
        make_points_df(spark, points), radius=1, tolerance=0.2
    )
    estimates = np.array(
        [row["ball_estimate"] for row in collect_dicts(result.orderBy("point_id"))]
    )
    assert np.all(slow.ball_weights(points.coords, points, 0.8) <= estimates)
    assert np.all(estimates <= slow.ball_weights(points.coords, points, 1.2))


@pytest.mark.parametrize(
    "points",
    [make_lattice_points(12, 300), Points.of([0, 1, 2, 1e18, 2e18, 3e18, -1e300])],
)
def test_fixed_radius_coreset(spark, any_plan, points):
    rows = collect_dicts(
        nets.fixed_radius_coreset(make_points_df(spark, points), 1.25).orderBy(
            "point_id"
        )
    )
    coreset_coords = np.array([row["coords"] for row in rows])
    labels, distances = slow.find_nearest_centers(points, coreset_coords)
    assert distances.max() <= 1.25 < 2 * slow.half_min_distance(coreset_coords)
    assert [row["weight"] for row in rows] == np.bincount(labels).tolist()


def test_fixed_radius_coreset_is_independent_of_limits_and_partitioning(spark):
    points = make_points_df(
        spark, Points.of(np.random.default_rng(1).normal(size=(20_000, 2)))
    )
    expected = collect_dicts(nets.fixed_radius_coreset(points, 1))
    with override_limits(spark, task_rows=2000):
        assert_same_rows(nets.fixed_radius_coreset(points.repartition(3), 1), expected)
