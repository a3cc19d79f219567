"""Check the documented guarantees of queries that are approximate or have several valid results."""

import math

import numpy as np
import pytest

from reachwise.queries import clustering, coverage, ongoing, retail, retail_sql
from tests import brute_force as slow
from tests.support import collect_dicts


def index_by_keys(rows, *keys):
    return {tuple(row[key] for key in keys): row for row in rows}


def get_selected_points(points, rows):
    """Return the input points referenced by the rows, asserting their coordinates are distinct."""
    selected = points.take(np.isin(points.ids, [row["point_id"] for row in rows]))
    assert len(set(map(tuple, selected.coords))) == len(rows)
    return selected


def objective_upper_bound(points, k, z):
    """Return an upper bound on the optimal objective from a heuristic k-center solution."""
    coreset = slow.build_coreset(points, 500, 1)
    radii = slow.search(coreset, k, z, 0)[-1].radius * np.array(
        [0.5, 0.6, 0.7, 0.85, 1]
    )
    return min(
        slow.objective(points, slow.cover(coreset, k, r, 0).centers.coords, z)
        for r in radii
    )


def assert_close_counts(estimates, exact):
    errors = np.abs(np.subtract(estimates, exact))
    exact = np.array(exact)
    assert min(estimates) >= 1
    assert np.mean(errors <= np.maximum(0.05 * exact, 2)) >= 0.99
    assert np.all(errors <= np.maximum(0.15 * exact, 3))


def test_approx_popularity(spark, tables):
    actual_by_key = index_by_keys(
        collect_dicts(retail.approx_popularity(spark, tables.folder)), "product_id"
    )
    exact = tables.sql(f"""WITH {retail_sql.PURCHASES}
        SELECT product_id, count(*) AS n, count(DISTINCT customer_id) AS buyers
        FROM purchases GROUP BY ALL""")
    rows = [actual_by_key.pop((row["product_id"],)) for row in exact]
    assert not actual_by_key
    assert [row["num_purchases"] for row in rows] == [row["n"] for row in exact]
    assert_close_counts(
        [r["popularity_estimate"] for r in rows], [r["buyers"] for r in exact]
    )


def test_buyer_summary_rollup(spark, tables):
    result = retail.buyer_summary_rollup(spark, tables.folder)
    actual_by_key = index_by_keys(collect_dicts(result), "product_id", "quarter")
    exact = tables.sql(f"""WITH {retail_sql.PURCHASES}
        SELECT product_id, date_trunc('quarter', invoice_ts)::DATE AS quarter,
               count(DISTINCT month(invoice_ts)) AS months, count(DISTINCT customer_id) AS buyers
        FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY ALL""")
    rows = [actual_by_key.pop((row["product_id"], row["quarter"])) for row in exact]
    assert not actual_by_key
    assert [row["num_months"] for row in rows] == [row["months"] for row in exact]
    assert_close_counts(
        [r["popularity_estimate"] for r in rows], [r["buyers"] for r in exact]
    )


def test_approx_pair_count(spark, tables):
    actual_by_key = index_by_keys(
        collect_dicts(retail.approx_pair_count(spark, tables.folder)),
        "is_total",
        "country",
    )
    counts = [
        row
        for row in tables.sql(retail_sql.ROW_AND_PAIR_COUNTS)
        if row["num_purchases"]
    ]
    exact_by_key = index_by_keys(counts, "is_total", "country")
    assert actual_by_key.keys() == exact_by_key.keys()
    for key, row in exact_by_key.items():
        assert actual_by_key[key]["num_purchases"] == row["num_purchases"]
        assert actual_by_key[key]["pairs_estimate"] == pytest.approx(
            row["num_pairs"], rel=0.06, abs=3
        )


def test_approx_objective(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(coverage.approx_objective(spark, tables.folder))
    assert len(rows) == 3 * len(tables.sql("SELECT DISTINCT plan_no FROM depots"))
    max_rank_error = 1 + math.ceil(points.size / 5000)
    for row in rows:
        distances = np.sort(
            slow.find_nearest_centers(points, tables.depots(row["plan_no"]))[1]
        )[::-1]
        z = row["z"]
        assert z == points.size * row["per_mille"] // 1000
        assert (
            distances[z + max_rank_error]
            <= row["objective_estimate"]
            <= distances[max(z - max_rank_error, 0)]
        )


def test_approx_ball_weights(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(
        coverage.approx_ball_weights(spark, tables.folder).orderBy("point_id")
    )
    assert [row["point_id"] for row in rows] == points.ids.tolist()
    estimates = np.array([row["ball_estimate"] for row in rows])
    assert np.all(slow.ball_weights(points.coords, points, 0.045) <= estimates)
    assert np.all(estimates <= slow.ball_weights(points.coords, points, 0.055))


def test_fixed_radius_coreset(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(
        clustering.fixed_radius_coreset(spark, tables.folder).orderBy("point_id")
    )
    coreset_coords = get_selected_points(points, rows).coords
    labels, distances = slow.find_nearest_centers(points, coreset_coords)
    assert distances.max() <= 0.03125 < 2 * slow.half_min_distance(coreset_coords)
    assert [row["weight"] for row in rows] == np.bincount(labels).tolist()


def test_any_partitioning(spark, tables):
    points = tables.points("sensor_points")
    rows = collect_dicts(clustering.kcenter_any_partitioning(spark, tables.folder))
    upper_bound = objective_upper_bound(points, 9, 200)
    assert 1 <= len(rows) <= 9 and rows[0]["n"] == points.size
    assert rows[0]["objective"] == slow.objective(
        points, get_selected_points(points, rows).coords, 200
    )
    assert (
        rows[0]["objective"] <= 24 * upper_bound
        and rows[0]["final_guess"] <= 2 * upper_bound
    )


def test_outlier_share(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(clustering.kcenter_outlier_share(spark, tables.folder))
    z = points.size // 100
    assert 1 <= len(rows) <= 10 and (rows[0]["n"], rows[0]["z"]) == (points.size, z)
    assert rows[0]["radius"] == slow.objective(
        points, get_selected_points(points, rows).coords, 2 * z
    )
    assert rows[0]["radius"] <= 4 * objective_upper_bound(points, 10, z)


def test_swap_refinement(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(clustering.center_swap_refinement(spark, tables.folder))
    initial_centers = slow.two_round(points, 10, 100, 16)[-1].centers
    assert 1 <= len(rows) <= 10
    assert rows[0]["initial_objective"] == slow.objective(
        points, initial_centers.coords, 100
    )
    assert rows[0]["objective"] == slow.objective(
        points, get_selected_points(points, rows).coords, 100
    )
    assert rows[0]["objective"] < rows[0]["initial_objective"]
    assert (
        slow.best_exchange(points, get_selected_points(points, rows).coords, 10, 100)
        >= rows[0]["objective"]
    )


def compute_trimmed_clusters(points, centroids):
    """Return each cluster's membership mask and cost, excluding the 100 farthest points overall."""
    labels, distances = slow.find_nearest_centers(points, np.array(centroids))
    member_masks = [
        (labels == label) & ~slow.flag_outliers(distances, 100)
        for label in range(len(centroids))
    ]
    return member_masks, [np.sum(distances[mask] ** 2) for mask in member_masks]


def test_trimmed_kmeans(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(
        clustering.trimmed_kmeans_baseline(spark, tables.folder).orderBy("cluster_no")
    )
    centroids = [(row["x1"], row["x2"]) for row in rows]
    member_masks, costs = compute_trimmed_clusters(points, centroids)
    assert len(rows) <= 10 and centroids == sorted(centroids)
    assert [row["num_members"] for row in rows] == [mask.sum() for mask in member_masks]
    assert [row["cost"] for row in rows] == pytest.approx(costs)

    baseline_cost = sum(
        compute_trimmed_clusters(
            points, slow.two_round(points, 10, 100, 16)[-1].centers.coords
        )[1]
    )
    assert (
        rows[0]["baseline_cost"] == pytest.approx(baseline_cost)
        and sum(costs) <= baseline_cost
    )
    means = [points.coords[mask].mean(axis=0) for mask in member_masks]
    assert sum(compute_trimmed_clusters(points, means)[1]) >= 0.99 * sum(costs)


def test_stream_coreset(spark, tables):
    points = tables.points("sensor_points")
    rows = collect_dicts(ongoing.stream_coreset(spark, tables.folder))
    weights = [row["weight"] for row in rows]
    assert (
        len(rows) <= 1000
        and min(weights) > 0
        and sum(weights) == rows[0]["n"] == points.size
    )
    # Farthest-first traversal is a 2-approximation: its radius is at most twice the optimum.
    lower_bound = (
        slow.objective(points, slow.farthest_first_traversal(points, 210).coords, 0) / 2
    )
    assert (
        slow.objective(points, get_selected_points(points, rows).coords, 0)
        <= rows[0]["reach"]
    )
    assert rows[0]["reach"] <= 8 * lower_bound


def test_stream_kcenter(spark, tables):
    points = tables.points("pickups")
    rows = collect_dicts(ongoing.stream_kcenter_outliers(spark, tables.folder))
    assert 1 <= len(rows) <= 10 and rows[0]["n"] == points.size
    assert rows[0]["objective"] == slow.objective(
        points, get_selected_points(points, rows).coords, 100
    )
    assert rows[0]["objective"] <= 5 * objective_upper_bound(points, 10, 100)


def test_stream_window_kcenter(spark, tables):
    result = collect_dicts(ongoing.stream_window_kcenter(spark, tables.folder))
    month_expr = "date_trunc('month', picked_ts)::DATE"
    months = tables.sql(
        f"SELECT DISTINCT {month_expr} AS month FROM pickups WHERE month IS NOT NULL"
    )
    assert {row["month"] for row in result} == {row["month"] for row in months}
    for month_row in months:
        points = tables.points("pickups", f"{month_expr} = '{month_row['month']}'")
        rows = [row for row in result if row["month"] == month_row["month"]]
        assert len(rows) <= 10 and rows[0]["n"] == points.size
        assert rows[0]["objective"] == slow.objective(
            points, get_selected_points(points, rows).coords, 10
        )
        assert rows[0]["objective"] <= 6 * objective_upper_bound(points, 10, 10)
