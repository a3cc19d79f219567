"""Test center swaps, density clusters, silhouettes and optimality bounds against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, collect_list, lit

from reachwise.frames import create_local_dataframe
from reachwise.operators import density, exchange, silhouette
from reachwise.operators.components import connected_components
from reachwise.plans.studies import optimality_gap
from reachwise.queries import clustering
from tests import brute_force as slow
from tests.brute_force import Points, make_lattice_points
from tests.support import (
    assert_same_rows,
    make_points_df,
    collect_dicts,
    override_limits,
)


def run_center_swaps(spark, points, num_initial, k, z, partitions=1):
    centers = make_points_df(spark, points.take(slice(num_initial)))
    ranked = centers.withColumn(
        "center_rank", (col("point_id") - int(points.ids[0])).cast("int")
    )
    return exchange.swap_centers(
        make_points_df(spark, points).repartition(partitions), ranked, k, z
    )


@pytest.mark.parametrize(("num_given", "k", "z"), [(3, 3, 8), (1, 3, 0), (1, 1, 5)])
def test_center_swaps_reach_local_optimum(spark, num_given, k, z):
    rng = np.random.default_rng(k)
    points = Points.of(rng.normal(size=(1500, 2)) + 6 * rng.integers(0, 2, (1500, 2)))
    result = run_center_swaps(spark, points, num_given, k, z)
    center_ids = [row.point_id for row in result.centers.collect()]
    assert result.objective == slow.objective(points, points.coords[center_ids], z)
    assert result.objective < result.initial_objective and len(center_ids) <= k
    assert (
        slow.best_exchange(points, points.coords[center_ids], k, z) >= result.objective
    )


def test_center_swaps_are_independent_of_partitioning_and_limits(spark):
    points = make_lattice_points(1, 200)
    with override_limits(spark, task_rows=7):
        small_block_result = run_center_swaps(spark, points, 2, 2, 9, partitions=3)
    assert_same_rows(
        run_center_swaps(spark, points, 2, 2, 9).centers,
        collect_dicts(small_block_result.centers),
    )


@pytest.mark.parametrize("task_rows", [10**6, 60])
def test_connected_components_on_long_path_star_and_single_edges(spark, task_rows):
    path = np.random.default_rng(0).permutation(300).tolist()
    star = [(1000, leaf) for leaf in range(1001, 1201)]
    edges = [*itertools.pairwise(path), *star, (-5, 2**62), (7, 7)]
    edges_df = create_local_dataframe(
        spark, ({"a": a, "b": b} for a, b in edges * 2), "a bigint, b bigint"
    )
    with override_limits(spark, task_rows=task_rows):
        actual = (
            connected_components(edges_df)
            .groupBy("component")
            .agg(collect_list("node"))
        )
    expected = [[-5, 2**62], list(range(300)), list(range(1000, 1201))]
    assert sorted(sorted(nodes) for _, nodes in actual.collect()) == expected


@pytest.mark.parametrize(
    ("points", "radius", "min_points"),
    [
        (make_lattice_points(1, 300), 0.25, 5),
        (Points.of(np.random.default_rng(2).random((500, 3))), 0.12, 4),
        pytest.param(
            Points.of([-0.4, 1.4, 0.4, 0.6, 1e18, 1e18, 9]), 1, 2, id="hidden edge"
        ),
        pytest.param(Points.of([1, 5, 9]), 1, 2, id="only noise"),
    ],
)
def test_density_clusters(spark, points, radius, min_points):
    actual = density.density_clusters(make_points_df(spark, points), radius, min_points)
    assert_same_rows(actual, slow.density_clusters(points, radius, min_points))


def test_density_clusters_on_pickups(spark, tables):
    expected = slow.density_clusters(tables.points("pickups"), 0.01875, 6)
    assert_same_rows(clustering.density_clusters(spark, tables.folder), expected)


def check_silhouettes(scores, points, labels, tolerance):
    rows = collect_dicts(scores.orderBy("point_id"))
    assert [(row["point_id"], row["center_rank"]) for row in rows] == [
        *zip(points.ids, labels)
    ]
    sizes = np.bincount(labels)
    for row, coords, label in zip(rows, points.coords, labels):
        sums = np.bincount(
            labels, slow.pairwise_distances(coords[None], points.coords)[0]
        )
        intra_cluster_mean = (
            sums[label] / (sizes[label] - 1) if sizes[label] > 1 else None
        )
        means = [
            sums[rank] / size
            for rank, size in enumerate(sizes)
            if size and rank != label
        ]
        a, b = row["own_distance"], row["other_distance"]
        for estimate, exact in ((a, intra_cluster_mean), (b, min(means, default=None))):
            assert (
                estimate is None
                if exact is None
                else abs(estimate - exact) <= tolerance * exact
            )
        expect_zero = None in (a, b) or a == b
        assert row["silhouette"] == (0 if expect_zero else (b - a) / max(a, b))


@pytest.mark.parametrize("tolerance", [0.05, 0.001])
@pytest.mark.parametrize("sizes", [(200, 60, 1, 39), (300,)])
def test_silhouettes_with_dense_clusters_singletons_and_duplicates(
    spark, sizes, tolerance
):
    coords = np.random.default_rng(0).standard_cauchy((300, 2))
    coords[20:200], coords[200:260] = coords[20:200] / 1000, 0.1
    points = Points.of(coords)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    rank = lit(labels.tolist())[col("point_id")]
    members = make_points_df(spark, points).withColumn("center_rank", rank)
    check_silhouettes(
        silhouette.compute_silhouettes(members, tolerance), points, labels, tolerance
    )


def test_silhouette_scores_and_report_on_pickups(spark, tables, tmp_path):
    points = tables.points("pickups")
    labels, distances = slow.find_nearest_centers(
        points, slow.two_round(points, 10, 100, 16)[-1].centers.coords
    )
    is_inlier = ~slow.flag_outliers(distances, 100)
    scores = clustering.cluster_silhouette(spark, tables.folder, str(tmp_path))
    check_silhouettes(scores, points.take(is_inlier), labels[is_inlier], 0.05)
    report = {
        row.center_rank: row
        for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    assert report.keys() == {None, *labels[is_inlier]}
    assert report[None].mean_silhouette == pytest.approx(
        scores.agg(avg("silhouette")).first()[0]
    )


@pytest.mark.parametrize(
    "points",
    [make_lattice_points(3, 24), Points.of([0, 0, 0, 7, 7, 9, 9, 50, 60])],
    ids=["any", "zero"],
)
def test_optimum_is_within_bounds(spark, points):
    center_sets = itertools.combinations(points.coords, 3)
    optimum = min(
        slow.objective(points, np.array(centers), 2) for centers in center_sets
    )
    row = optimality_gap(
        make_points_df(spark, points), 3, 2, num_shards=2, factor=4
    ).first()
    assert row.lower_bound <= optimum <= row.upper_bound <= 4 * row.lower_bound
    assert row.gap == (row.two_round_objective / row.lower_bound if optimum else None)
    assert optimality_gap(make_points_df(spark, points), 3, points.size, 2, 4).isEmpty()


def test_optimality_gap_on_pickups(spark, tables):
    points = tables.points("pickups")
    rows = clustering.kcenter_optimality_gap(spark, tables.folder).collect()
    centers = points.take(np.isin(points.ids, [row.point_id for row in rows])).coords
    two_round = slow.objective(
        points, slow.two_round(points, 10, 100, 16)[-1].centers.coords, 100
    )
    assert len(np.unique(centers, axis=0)) == len(rows) <= 10
    assert (rows[0].n, rows[0].two_round_objective) == (points.size, two_round)
    assert rows[0].upper_bound == slow.objective(points, centers, 100) <= two_round
    assert rows[0].lower_bound <= rows[0].upper_bound <= 4 * rows[0].lower_bound
