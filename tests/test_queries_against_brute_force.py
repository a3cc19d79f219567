"""Check that iterative queries match their brute-force reference implementations."""

import math
from collections import Counter

import numpy as np

from reachwise.queries import clustering, coverage, files, ongoing, retail, retail_sql
from tests import brute_force as slow
from tests.brute_force import Points
from tests.support import assert_same_rows


def assert_result_matches(result, expected_rows, tolerance=0.0):
    """Assert that the result matches the expected rows, ignoring fields not in its schema."""
    assert expected_rows
    columns = result.columns
    assert_same_rows(
        result,
        [{name: row[name] for name in columns} for row in expected_rows],
        tolerance,
    )


def parse_text_points(tables, table_name, dimension):
    rows = tables.sql(f"SELECT line FROM {table_name} ORDER BY file_name, line_no")
    return slow.parse_points([row["line"] for row in rows], dimension)


def keys(tables, table_name, key_expr, where="true"):
    has_valid_coords = "len(coords) = 2 AND isfinite(coords[1]) AND isfinite(coords[2])"
    query = f"SELECT DISTINCT {key_expr} AS key FROM {table_name} WHERE {has_valid_coords} AND {where}"
    return sorted(row["key"] for row in tables.sql(query) if row["key"] is not None)


def expected_pick_rows(centers, **extra_fields):
    distances = slow.pairwise_distances(centers.coords, centers.coords)
    return [
        {
            "center_rank": rank,
            "point_id": point_id,
            "weight": weight,
            "x1": coords[0],
            "x2": coords[1],
            "pick_distance": distances[rank, :rank].min() if rank else None,
            **extra_fields,
        }
        for rank, (point_id, coords, weight) in enumerate(zip(*centers))
    ]


def expected_label_rows(points, centers, z):
    labels, distances = slow.find_nearest_centers(points, centers.coords)
    return [
        {
            "point_id": point_id,
            "center_rank": label,
            "center_id": centers.ids[label],
            "distance": distance,
            "is_outlier": is_outlier,
        }
        for point_id, label, distance, is_outlier in zip(
            points.ids, labels, distances, slow.flag_outliers(distances, z)
        )
    ]


def test_direct_job(spark, tables):
    points = parse_text_points(tables, "location_text", 2)
    expected = slow.build_center_rows(
        slow.search(points, 10, 100, 0), points, 100, k=10
    )
    assert expected[0]["objective"] <= 3 * expected[0]["final_guess"]
    assert_result_matches(files.direct_kcenter_job(spark, tables.folder), expected)


def test_two_round_job(spark, tables):
    points = parse_text_points(tables, "sensor_text", 7)
    expected = slow.build_center_rows(
        slow.two_round(points, 9, 200, 16), points, 200, k=9, num_shards=16
    )
    assert_result_matches(files.two_round_kcenter_job(spark, tables.folder), expected)


def test_direct_vs_two_round(spark, tables):
    points = parse_text_points(tables, "location_text", 2)
    solver_inputs = {
        "direct": (points, 0),
        "two_round": (slow.build_coreset(points, 111, 16), 2),
    }
    rows = [
        slow.build_center_rows(slow.search(solver_points, 10, 100, alpha), points, 100)[
            0
        ]
        | {"method": method, "solver_points": solver_points.size}
        for method, (solver_points, alpha) in solver_inputs.items()
    ]
    rows = [row | {"ratio": row["objective"] / rows[0]["objective"]} for row in rows]
    assert_result_matches(files.direct_vs_two_round(spark, tables.folder), rows)


def test_farthest_first(spark, tables):
    shards = slow.split_into_shards(tables.points("sensor_points"), 16)
    rows = [
        row
        for shard_id, shard in shards.items()
        for row in expected_pick_rows(
            slow.farthest_first_traversal(shard, 210), shard=shard_id
        )
    ]
    assert_result_matches(clustering.farthest_first(spark, tables.folder), rows)


def test_weighted_coreset(spark, tables):
    shards = slow.split_into_shards(tables.points("pickups"), 16)
    rows = [
        row
        for shard_id, shard in shards.items()
        for row in expected_pick_rows(
            slow.farthest_first_traversal(shard, 111), shard=shard_id
        )
    ]
    assert_result_matches(clustering.weighted_coreset(spark, tables.folder), rows)


def test_global_farthest_first(spark, tables):
    points = tables.points("sensor_points")
    centers = slow.farthest_first_traversal(points, 25)
    rows = [
        row
        | {
            "radius": slow.objective(
                points, centers.coords[: row["center_rank"] + 1], 0
            )
        }
        for row in expected_pick_rows(centers)
    ]
    assert_result_matches(clustering.global_farthest_first(spark, tables.folder), rows)


def test_multilevel_coreset(spark, tables):
    shards = slow.split_into_shards(tables.points("pickups"), 64)
    shard_coresets = {
        shard_id: slow.farthest_first_traversal(shard, 111)
        for shard_id, shard in shards.items()
    }
    group_coresets = [
        slow.farthest_first_traversal(
            Points.joined(
                coreset
                for shard_id, coreset in shard_coresets.items()
                if shard_id // 8 == group
            ),
            111,
        )
        for group in range(8)
    ]
    rows = expected_pick_rows(
        slow.farthest_first_traversal(Points.joined(group_coresets), 111)
    )
    assert_result_matches(clustering.multilevel_coreset(spark, tables.folder), rows)


def test_coreset_quality(spark, tables):
    shards = slow.split_into_shards(tables.points("sensor_points"), 16).values()
    rows = []
    for size in (16, 32, 64, 128, 256):
        coresets = [slow.farthest_first_traversal(shard, size) for shard in shards]
        errors = np.concatenate(
            [
                slow.find_nearest_centers(shard, coreset.coords)[1]
                for shard, coreset in zip(shards, coresets)
            ]
        )
        metrics = {"max_error": errors.max(), "mean_error": errors.mean()}
        rows.append(
            {
                "m": size,
                "coreset_size": sum(coreset.size for coreset in coresets),
                **metrics,
            }
        )
    assert_result_matches(
        clustering.coreset_quality(spark, tables.folder), rows, tolerance=1e-12
    )


def test_greedy_cover(spark, tables):
    cover = slow.cover(
        tables.points("demand_sites", "weight >= 0", "weight"), 10, 0.03125, 0
    )
    rows = [
        row | {"ball_weight": ball_weight, "uncovered_weight": uncovered_weight}
        for row, ball_weight, uncovered_weight in zip(
            expected_pick_rows(cover.centers), cover.ball_weights, cover.uncovered
        )
    ]
    assert_result_matches(clustering.greedy_cover(spark, tables.folder), rows)


def test_weighted_kcenter(spark, tables):
    sites = tables.points("demand_sites", "weight >= 0", "weight")
    rows = slow.build_center_rows(slow.search(sites, 10, 100, 2))
    assert_result_matches(
        clustering.weighted_kcenter_outliers(spark, tables.folder), rows
    )


def test_direct_kcenter(spark, tables):
    sites = tables.points("demand_sites")
    rows = slow.build_center_rows(slow.search(sites, 10, 10, 0), sites, 10)
    assert_result_matches(clustering.kcenter_outliers(spark, tables.folder), rows)


def test_two_round_kcenter(spark, tables):
    points = tables.points("pickups")
    rows = slow.build_center_rows(slow.two_round(points, 10, 100, 16), points, 100)
    assert_result_matches(clustering.mr_kcenter_outliers(spark, tables.folder), rows)


def test_summary_and_resumed_run(spark, tables):
    points = tables.points("sensor_points")
    rows = slow.build_center_rows(
        slow.two_round(points, 9, 200, 16), points, 200, k=9, num_shards=16
    )
    assert_result_matches(clustering.kcenter_summary(spark, tables.folder), rows[:1])
    assert_result_matches(ongoing.two_round_resume(spark, tables.folder), rows)


def test_kcenter_per_territory(spark, tables):
    rows = []
    for territory_id in keys(tables, "demand_sites", "territory_id", "weight >= 0"):
        sites = tables.points(
            "demand_sites", f"weight >= 0 AND territory_id = {territory_id}", "weight"
        )
        if sites.weights.sum() > 3:
            rows += slow.build_center_rows(
                slow.search(sites, 3, 3, 0), territory_id=territory_id
            )
    assert_result_matches(clustering.kcenter_per_territory(spark, tables.folder), rows)


def test_kcenter_per_fleet(spark, tables):
    rows = []
    for fleet_id in keys(tables, "pickups", "fleet_id"):
        points = tables.points("pickups", f"fleet_id = {fleet_id}")
        if points.size > 10:
            rows += slow.build_center_rows(
                slow.two_round(points, 3, 10, 8), points, 10, fleet_id=fleet_id
            )
    assert_result_matches(clustering.kcenter_per_fleet(spark, tables.folder), rows)


def test_cluster_assignments(spark, tables):
    points = tables.points("sensor_points")
    rows = expected_label_rows(
        points, slow.two_round(points, 9, 300, 16)[-1].centers, 300
    )
    assert_result_matches(clustering.cluster_assignments(spark, tables.folder), rows)


def test_cluster_profiles(spark, tables):
    points = tables.points("pickups")
    centers = slow.two_round(points, 10, 100, 16)[-1].centers
    labels, distances = slow.find_nearest_centers(points, centers.coords)
    is_outlier = slow.flag_outliers(distances, 100)
    rows = expected_pick_rows(centers)
    for rank, row in enumerate(rows):
        member_distances = distances[(labels == rank) & ~is_outlier]
        row |= {
            "num_members": len(member_distances),
            "num_outliers": is_outlier[labels == rank].sum(),
        }
        row |= {
            "radius": member_distances.max(),
            "mean_distance": member_distances.mean(),
        }
    assert_result_matches(
        clustering.cluster_profiles(spark, tables.folder), rows, tolerance=1e-12
    )


def test_customer_segments(spark, tables):
    customers = tables.sql(f"""WITH {retail_sql.PURCHASES}
        SELECT customer_id, [count(DISTINCT product_id), count(DISTINCT transaction_id)] AS counts
        FROM purchases GROUP BY customer_id ORDER BY customer_id""")
    points = Points.of([list(map(math.sqrt, row["counts"])) for row in customers])
    points = points._replace(ids=np.array([row["customer_id"] for row in customers]))
    rows = [
        row | {"customer_id": row["point_id"], "center_customer_id": row["center_id"]}
        for row in expected_label_rows(
            points, slow.two_round(points, 5, 10, 16)[-1].centers, 10
        )
    ]
    assert_result_matches(clustering.customer_segments(spark, tables.folder), rows)


def test_holdout_scoring(spark, tables):
    training_points = tables.points("pickups", "picked_ts < '2025-07-01'")
    centers = slow.two_round(training_points, 10, 100, 16)[-1].centers
    threshold = slow.objective(training_points, centers.coords, 100)
    rows = [
        row | {"threshold": threshold, "is_outlier": row["distance"] > threshold}
        for row in expected_label_rows(
            tables.points("pickups", "picked_ts >= '2025-07-01'"), centers, 0
        )
    ]
    assert_result_matches(
        clustering.kcenter_holdout_scoring(spark, tables.folder), rows
    )


def test_shard_count_sweep(spark, tables):
    points, rows = tables.points("pickups"), []
    for num_shards in (8, 16, 32, 64):
        coreset = slow.build_coreset(points, 111, num_shards)
        summary = slow.build_center_rows(slow.search(coreset, 10, 100, 2), points, 100)[
            0
        ]
        rows.append(summary | {"num_shards": num_shards, "coreset_size": coreset.size})
    assert_result_matches(clustering.shard_count_sweep(spark, tables.folder), rows)


def test_parameter_sweep(spark, tables):
    points = tables.points("sensor_points")
    rows = [
        slow.build_center_rows(slow.two_round(points, k, z, 16), points, z, k=k)[0]
        for k in (3, 9, 10)
        for z in (0, 100, 200)
    ]
    assert_result_matches(clustering.parameter_sweep(spark, tables.folder), rows)


def test_radius_search_trace(spark, tables):
    points = tables.points("pickups")
    coreset = slow.build_coreset(points, 111, 16)
    rows = [
        slow.build_center_rows(
            [guess], points, 100, alpha=alpha, guess_no=guess_no, radius=guess.radius
        )[0]
        | {"feasible": guess.uncovered[-1] <= 100}
        for alpha in (0, 1, 2)
        for guess_no, guess in enumerate(slow.search(coreset, 10, 100, alpha), start=1)
    ]
    assert_result_matches(clustering.radius_search_trace(spark, tables.folder), rows)


def test_coreset_incremental_merge(spark, tables):
    quarter_expr = "date_trunc('quarter', received_on)::DATE"
    coresets = []
    rows = []
    for batch in keys(tables, "pickups", quarter_expr):
        coresets.append(
            slow.build_coreset(
                tables.points("pickups", f"{quarter_expr} = '{batch}'"), 111, 4
            )
        )
        merged_coreset = Points.joined(coresets)
        if (total_weight := merged_coreset.weights.sum()) > 100:
            guesses = slow.search(merged_coreset, 10, 100, 2)
            rows += slow.build_center_rows(
                guesses, batch=batch, total_weight=total_weight
            )
    assert_result_matches(ongoing.coreset_incremental_merge(spark, tables.folder), rows)


def test_extend_centers(spark, tables):
    points = tables.points("pickups")
    centers = tables.depots(2)
    rows = []
    for step in range(1, 6):
        _, distances = slow.find_nearest_centers(points, centers)
        selected_idx = np.argsort(-distances, kind="stable")[100]
        centers = np.vstack([centers, points.coords[selected_idx]])
        rows.append(
            {
                "step": step,
                "point_id": points.ids[selected_idx],
                "objective_before": distances[selected_idx],
                "objective_after": slow.objective(points, centers, 100),
            }
        )
    assert_result_matches(coverage.extend_centers(spark, tables.folder), rows)


def test_greedy_reach(spark, tables):
    pairs = [tuple(row.values()) for row in tables.sql(retail_sql.DISTINCT_PAIRS)]
    reached_buyers, rows = set(), []
    while len(rows) < 10 and (
        gains := Counter(
            product for product, buyer in pairs if buyer not in reached_buyers
        )
    ):
        best_product = min(gains, key=lambda product: (-gains[product], product))
        reached_buyers |= {buyer for product, buyer in pairs if product == best_product}
        metrics = {
            "new_buyers": gains[best_product],
            "reached_buyers": len(reached_buyers),
        }
        rows.append({"place": len(rows) + 1, "product_id": best_product, **metrics})
    assert_result_matches(retail.greedy_reach_products(spark, tables.folder), rows)
