"""Check that peak memory per task stays low regardless of input size."""

import re
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    format_string,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reachwise.operators import (
    coreset,
    exchange,
    kcenter,
    large_groups,
    recommendations,
    summaries,
)
from reachwise.points import filter_valid_points, with_unit_weight
from reachwise.queries import clustering, ongoing
from reachwise.settings import task_count
from reachwise.streaming import retail
from tests import brute_force as slow
from tests.brute_force import Points
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    override_limits,
    set_options,
)


def make_uniform_points(spark, num_points, dimension):
    """Return a single-partition DataFrame of points uniformly distributed over a hypercube."""
    coord_cols = (pmod(xxhash64("id", lit(axis)), 4096) for axis in range(dimension))
    df = spark.range(num_points, numPartitions=1).withColumn(
        "coords", array(*coord_cols)
    )
    return filter_valid_points(df.withColumnRenamed("id", "point_id"), dimension)


def limit_traversal_memory(bytes_per_point):
    """Patch shard traversal to raise MemoryError if peak allocation exceeds the per-point limit."""
    original_picks_of = coreset.picks_of

    def traced_picks_of(block, *args):
        # Warm up first so that imports on a worker's first call are not measured.
        original_picks_of(block.slice(0, 1), *args)
        tracemalloc.start()
        try:
            centers, (_, peak_bytes) = (
                original_picks_of(block, *args),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        if peak_bytes > bytes_per_point * block.num_rows:
            raise MemoryError(peak_bytes / block.num_rows)
        return centers

    return mock.patch.object(coreset, "picks_of", traced_picks_of)


def test_shard_traversal_uses_single_copy_of_coordinates(spark):
    points = make_uniform_points(spark, 200_000, 7)
    with limit_traversal_memory(bytes_per_point=140):
        centers = kcenter.shard_coresets(points, k=3, z=4, num_shards=1)
        centers = collect_dicts(centers.orderBy("center_rank"))
    expected = slow.farthest_first_traversal(
        Points.of(points.toArrow()["coords"].to_pylist()), 8
    )
    assert [row["point_id"] for row in centers] == list(expected.ids)
    assert [row["weight"] for row in centers] == list(expected.weights)


def test_kcenter_summary_does_not_copy_shard_coordinates(spark, tmp_path):
    single_shard_point_id = col("point_id") * clustering.SHARDS
    points = make_uniform_points(spark, 100_000, 7).withColumn(
        "point_id", single_shard_point_id
    )
    points.write.parquet(f"{tmp_path}/sensor_points.parquet")
    with limit_traversal_memory(bytes_per_point=7 * 8):
        (summary,) = collect_dicts(clustering.kcenter_summary(spark, str(tmp_path)))
    assert summary["n"] == 100_000


def test_unordered_shard_breaks_ties_and_sums_in_id_order():
    rng = np.random.default_rng(0)
    coords = rng.integers(0, 5, (500, 3)).astype(float).tolist()
    sorted_table = pa.table({"point_id": np.arange(500), "coords": coords})
    shuffled_table = pa.Table.from_batches(
        sorted_table.take(rng.permutation(500)).to_batches(37)
    )
    centers = coreset.picks_of(shuffled_table, [20], order="point_id")
    expected = slow.farthest_first_traversal(Points.of(coords), 20)
    assert centers["point_id"].to_pylist() == list(expected.ids)
    assert centers["weight"].to_pylist() == list(expected.weights)
    assert centers.equals(coreset.picks_of(sorted_table, [20]))


def limit_kernel_rows(module, kernel_name, max_rows):
    """Patch a kernel to raise MemoryError if its table or coordinate array exceeds max_rows points."""
    kernel = getattr(module, kernel_name)

    def checked_kernel(block, *args):
        num_rows = block.num_rows if hasattr(block, "num_rows") else block.shape[1]
        if num_rows > max_rows:
            raise MemoryError(num_rows)
        return kernel(block, *args)

    return mock.patch.object(module, kernel_name, checked_kernel)


def test_grid_summary_processes_large_partition_in_small_blocks(spark):
    points = with_unit_weight(make_uniform_points(spark, 200_000, 2))
    cell_keys = [floor(col("coords")[axis] / 512) for axis in range(2)]
    expected_cells = (
        points.groupBy(*cell_keys).agg(F.min("point_id"), count("*")).collect()
    )
    with limit_kernel_rows(summaries, "finest_cells", 70_000):
        summary = (
            summaries.build_grid_summary(points, 100)
            .select("point_id", "weight")
            .collect()
        )
    assert sorted(summary) == sorted(row[2:] for row in expected_cells)


def test_grouped_grid_summary_merges_cells_across_blocks(spark):
    points = with_unit_weight(make_uniform_points(spark, 3000, 2)).withColumn(
        "team", col("point_id") % 9
    )
    expected = collect_dicts(summaries.build_grid_summary(points, 20, ["team"]))
    with override_limits(spark, block_rows=100):
        assert_same_rows(summaries.build_grid_summary(points, 20, ["team"]), expected)


def test_oversized_shard_is_split_into_small_blocks(spark):
    points = make_uniform_points(spark, 300_000, 7)
    single_task_rows = collect_dicts(
        coreset.weighted_coreset(points, 4, 1).drop("distance_sum")
    )
    with override_limits(spark, task_rows=290_000), limit_kernel_rows(
        large_groups, "pack", 70_000
    ):
        assert_same_rows(
            coreset.weighted_coreset(points, 4, 1).drop("distance_sum"),
            single_task_rows,
        )


def test_recommendations_avoid_sort_and_fan_out_for_skewed_customers(spark):
    unpurchased_ids = [64, 65, 128, 129, 4000]
    products_df = spark.range(1, 5001).withColumn(
        "product_id", format_string("%04d", "id")
    )
    full_purchases_df = products_df.withColumns(
        {"country": lit("X"), "customer_id": lit(1)}
    )
    split_purchases_df = full_purchases_df.withColumn(
        "customer_id", col("id").isin(unpurchased_ids).cast("int") + 2
    )
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with set_options(spark, no_broadcast), override_limits(
        spark, broadcast_rows=1, task_rows=500
    ):
        result = recommendations.recommend_popular(
            full_purchases_df.union(split_purchases_df), 5, "country"
        )
        plan = get_executed_plan(result)
        actual = sorted(result.collect())
    assert actual == [
        ("X", customer_id, rank, f"{product_id:04}", 2)
        for customer_id, product_ids in [(2, unpurchased_ids), (3, range(1, 6))]
        for rank, product_id in enumerate(product_ids, start=1)
    ]
    assert "SortMergeJoin" not in plan
    assert re.search(
        rf"hashpartitioning\(.*word#\w+, {max(task_count(spark), 40)}\)", plan
    )


def test_recommendations_split_large_partition_before_deduplicating_pairs(spark):
    purchases_df = spark.range(24_000, numPartitions=1).select(
        lit("X").alias("country"),
        (col("id") % 4000).alias("customer_id"),
        (col("id") % 6).cast("string").alias("product_id"),
    )
    stage_patch = mock.patch.object(
        recommendations, "stage", wraps=recommendations.stage
    )
    with override_limits(spark, task_rows=1200), stage_patch as stage_spy:
        actual = recommendations.recommend_popular(purchases_df, 1, "country").collect()
    assert sorted(actual) == [
        ("X", customer_id, 1, str(1 - customer_id % 2), 2000)
        for customer_id in range(4000)
    ]
    pairs_df = stage_spy.call_args.args[0]
    partition_counts_df = pairs_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) <= 1200
    pre_shuffle_plan = get_executed_plan(pairs_df).rpartition("Exchange")[2]
    assert "Aggregate" not in pre_shuffle_plan


def test_center_swaps_are_evaluated_in_small_blocks(spark):
    points = make_uniform_points(spark, 150_000, 2)
    initial_centers = points.where("point_id = 0").withColumn("center_rank", lit(0))
    skip_repartition = mock.patch.object(
        exchange, "spread_out", lambda points, _: points
    )
    with skip_repartition, limit_kernel_rows(exchange, "best_exchange", 70_000):
        result = exchange.swap_centers(points, initial_centers, k=1, z=3)
    with override_limits(spark, block_rows=150_000):
        expected = exchange.swap_centers(points, initial_centers, k=1, z=3)
    assert result.objective == expected.objective < result.initial_objective
    assert_same_rows(result.centers, collect_dicts(expected.centers))


def test_swap_search_does_not_materialize_full_candidate_slot_matrix():
    rng = np.random.default_rng(0)
    num_points = 60_000
    num_slots = 20
    z = 3
    coords = rng.integers(0, 200, (2, num_points)).astype(float)
    ids = rng.permutation(num_points)
    coords[:, :5000] = 100.0
    witnesses = coords[:, -30:]
    slot_distances = rng.integers(40, 200, (30, num_slots)).astype(float)
    tracemalloc.start()
    try:
        best_swap = exchange.best_exchange(
            coords, ids, witnesses, slot_distances, z, np.inf
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    candidate_distances = np.sqrt(
        ((coords[:, :, None] - witnesses[:, None]) ** 2).sum(axis=0)
    )
    expected = []
    for slot in range(num_slots):
        nearest_distances = np.minimum(candidate_distances, slot_distances[:, slot])
        bounds = np.sort(nearest_distances)[:, -z - 1]
        uncovered_counts = (nearest_distances > bounds[:, None]).sum(axis=1)
        best_idx = np.lexsort([ids, uncovered_counts, bounds])[0]
        expected.append(
            (bounds[best_idx], uncovered_counts[best_idx], ids[best_idx], slot)
        )
    assert (
        best_swap.bound,
        best_swap.missed,
        ids[best_swap.row],
        best_swap.slot,
    ) == min(expected)
    assert peak_bytes < 8 * num_points * num_slots


def test_center_swap_is_scored_without_sorting_all_points(spark):
    points = make_uniform_points(spark, 20_000, 2)
    initial_centers = points.where("point_id = 0").withColumn("center_rank", lit(0))
    with mock.patch.object(
        exchange, "farthest_points", wraps=exchange.farthest_points
    ) as farthest_points_spy:
        result = exchange.swap_centers(points, initial_centers, k=1, z=3)
    offsets = (
        np.array(points.toArrow()["coords"].to_pylist()) - result.centers.first().coords
    )
    assert result.objective == np.sort(np.sqrt((offsets**2).sum(axis=1)))[-4]
    assert farthest_points_spy.call_args.args[0].count() < 1000


def test_trimmed_kmeans_initialization_stays_within_memory_limit(spark, tmp_path):
    single_shard_point_id = col("point_id") * clustering.SHARDS
    points = make_uniform_points(spark, 200_000, 2).withColumn(
        "point_id", single_shard_point_id
    )
    points.write.parquet(f"{tmp_path}/pickups.parquet")
    with limit_traversal_memory(bytes_per_point=70):
        clusters = collect_dicts(
            clustering.trimmed_kmeans_baseline(spark, str(tmp_path))
        )
    assert sum(row["num_members"] for row in clusters) == 200_000 - clustering.Z
    assert sum(row["cost"] for row in clusters) <= clusters[0]["baseline_cost"]


def test_traversal_stores_only_index_distance_and_label_per_point(spark):
    with limit_traversal_memory(bytes_per_point=28):
        centers = collect_dicts(
            kcenter.shard_coresets(
                make_uniform_points(spark, 300_000, 2), 3, 4, num_shards=1
            )
        )
    assert len(centers) == 8
    assert sum(row["weight"] for row in centers) == 300_000


def test_stream_deduplicates_within_and_across_small_blocks(spark, tmp_path):
    original_blocks_of = retail.blocks_of
    row_id = col("id")

    def checked_blocks_of(batches, size):
        for block in original_blocks_of(batches, size):
            if block.num_rows > 70_000:
                raise MemoryError(block.num_rows)
            yield block

    spark.range(150_000, numPartitions=1).select(
        (row_id % 2).cast("string").alias("product_id"),
        (row_id % 1000).alias("customer_id"),
        lit(1).alias("quantity"),
        lit("2025-01-01").cast("timestamp_ntz").alias("invoice_ts"),
        lit("2025-01-02").cast("date").alias("received_on"),
    ).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with mock.patch.object(retail, "blocks_of", checked_blocks_of):
        daily_popularity_df = ongoing.stream_daily_popularity(spark, str(tmp_path))
    assert sorted(daily_popularity_df.drop("day").collect()) == [("0", 500), ("1", 500)]
