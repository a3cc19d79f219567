"""Test cluster readiness: physical plans, data skew, task failures and shared storage."""

import re
from unittest import mock

import pytest
from pyspark import SparkContext, TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, spark_partition_id, when

from reachwise import scratch
from reachwise.frames import bloom_prefilter
from reachwise.kernels.blocks import first_points_and_positions
from reachwise.operators import balls, coreset, kcenter, nearest, summaries, tiles
from reachwise.plans.kcenter_jobs import run_two_round_job
from reachwise.points import filter_valid_points, with_unit_weight
from reachwise.queries import clustering, coverage, retail
from reachwise.settings import Limits, get_limits, task_count
from tests import brute_force as slow
from tests.brute_force import make_lattice_points
from tests.support import (
    assert_same_rows,
    count_jobs,
    get_executed_plan,
    make_points_df,
    collect_dicts,
    override_limits,
    set_options,
)


def count_shuffles(plan):
    return len(re.findall(r"[-+] Exchange ", plan))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    with set_options(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(retail.country_purchases(spark, sample.folder))
    assert "GreaterThan(quantity,0)" in plan and "EqualTo(country,Velmora)" in plan
    assert (
        "struct<product_id:string,quantity:int,customer_id:bigint,country:string>"
        in plan
    )


def test_ranking_aggregates_before_each_shuffle_and_avoids_full_sort(spark, sample):
    plan = get_executed_plan(retail.top_products(spark, sample.folder))
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.*HashAggregate", plan))
        == 2
    )
    assert "TakeOrderedAndProject" in plan and "Sort " not in plan


def test_scoring_few_centers_runs_in_jvm_without_shuffle(spark, sample):
    plan = get_executed_plan(coverage.farthest_points(spark, sample.folder))
    assert count_shuffles(plan) == 0 and "Arrow" not in plan and "Join" not in plan


def test_distance_filter_does_not_recompute_distance(spark, sample):
    plan = get_executed_plan(coverage.uncovered_points(spark, sample.folder))
    assert plan.count("SQRT") == len(sample.depots(2))


def test_weighted_coreset_uses_one_shuffle(spark, sample):
    assert (
        count_shuffles(
            get_executed_plan(clustering.weighted_coreset(spark, sample.folder))
        )
        == 1
    )


def test_point_file_shard_sizes_are_bounded_without_count_job(spark, tmp_path):
    # The synthetic bad lines are placed so that all points fall into the first of the four shards.
    lines = [f"{n % 17},{n % 23}" if n % 4 == 0 else "bad" for n in range(301)]
    path, runs = tmp_path / "points.txt", []
    path.write_text("\n".join(lines))

    def count_jobs_for(task_rows):
        job_args = spark, str(path), f"{tmp_path}/out-{task_rows}", 3, 2, 4, 2
        with override_limits(spark, task_rows=task_rows):
            return count_jobs(spark, lambda: runs.append(run_two_round_job(*job_args)))

    assert count_jobs_for(1000) == count_jobs_for(76) < count_jobs_for(75)
    assert (
        len({tuple(sorted(run.table("n", "objective").collect())) for run in runs}) == 1
    )
    path.write_text("\n".join(f"{n % 17},{n % 23}" for n in range(301)))
    assert count_jobs_for(1000) == count_jobs_for(76)


def test_two_phase_aggregation_uses_two_shuffles(spark, sample):
    assert (
        count_shuffles(
            get_executed_plan(retail.popularity_two_phase(spark, sample.folder))
        )
        == 2
    )


def test_initial_radius_scans_once_and_retains_few_rows(spark, sample, crowded):
    assert (
        get_executed_plan(clustering.initial_radius(spark, sample.folder)).count(
            "FileScan"
        )
        == 1
    )
    retained_ids = first_points_and_positions(crowded.toArrow(), [], 14)[
        "point_id"
    ].to_pylist()
    assert retained_ids == [*range(15), 16, 17, 19]


def test_single_partition_self_join_is_balanced_across_tasks(spark, crowded):
    with mock.patch.object(
        balls, "range_sums", wraps=balls.range_sums
    ) as range_sums_spy:
        balls.ball_weights(crowded.coalesce(1), crowded.coalesce(1), 1)
    sums_df = tiles.range_sums(*range_sums_spy.call_args.args)
    sizes = [
        size for _, size in sums_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) >= min(task_count(spark), 8) and max(sizes) < 2 * sum(
        sizes
    ) / len(sizes)


def check_broadcast_balls_and_get_plan(spark, partitions, filled):
    """Check 20 ball weights over 960 points in the first ``filled`` partitions; return the plan."""
    candidates = make_lattice_points(1, 20)
    points = make_lattice_points(2, 960)
    points_df = make_points_df(spark, points._replace(ids=range(points.size)))
    partitioned_df = points_df.repartitionById(
        partitions, (col("point_id") % filled).cast("int")
    )
    with override_limits(spark, tile_rows=4):
        result = balls.ball_weights(
            make_points_df(spark, candidates), scratch.checkpoint(partitioned_df), 1
        )
    expected_weights = slow.ball_weights(candidates.coords, points, 1)
    assert sorted(result.collect()) == list(zip(candidates.ids, expected_weights))
    return get_executed_plan(result)


@pytest.fixture
def four_cores():
    with mock.patch.object(SparkContext, "defaultParallelism", 4):
        yield


def test_broadcast_ball_weights_repartitions_points_only_when_skewed(spark, four_cores):
    assert (
        count_shuffles(
            check_broadcast_balls_and_get_plan(spark, partitions=4, filled=4)
        )
        == 1
    )
    assert (
        count_shuffles(
            check_broadcast_balls_and_get_plan(spark, partitions=4, filled=1)
        )
        == 2
    )


def test_broadcast_ball_weights_coalesces_only_small_partitions(spark, four_cores):
    def get_coalesce_target(filled):
        return int(
            re.search(
                r"Coalesce (\d+)", check_broadcast_balls_and_get_plan(spark, 24, filled)
            )[1]
        )

    assert get_coalesce_target(filled=24) == 6 and get_coalesce_target(filled=4) >= 24


def test_bloom_prefilter_prunes_rows_without_false_negatives(spark):
    stored_df = spark.range(200_000)
    batch_df = spark.range(0, 400_000, 100)
    filtered_df = bloom_prefilter(stored_df, batch_df, ["id"])
    assert (
        filtered_df.where("id % 100 = 0").count() == 2000 and filtered_df.count() < 2100
    )
    with override_limits(spark, broadcast_rows=3):
        assert (
            bloom_prefilter(stored_df, batch_df, ["id"]).where("id % 100 = 0").count()
            == 2000
        )


@pytest.fixture
def crowded(spark):
    """90,000 points on a lattice, a third of them at the origin."""
    grid_index = when(col("id") % 3 > 0, col("id")).otherwise(0)
    coords = array(grid_index % 300, floor(grid_index / 300)).alias("coords")
    points_df = spark.range(90_000).select(col("id").alias("point_id"), coords)
    return with_unit_weight(filter_valid_points(points_df, 2))


def test_duplicate_coordinates_are_distributed_across_tiles_and_tasks(spark, crowded):
    with override_limits(spark, task_rows=10_000, tile_rows=1000):
        tiled_df = tiles.tile_points(crowded, 90_000, 2, ["weight"]).rows
    partition_stats = (
        tiled_df.groupBy(spark_partition_id())
        .agg(F.sum("weight"), F.max("weight"))
        .collect()
    )
    assert sum(total for _, total, _ in partition_stats) == 90_000
    assert all(
        total < 20_000 and max_weight <= 1000
        for _, total, max_weight in partition_stats
    )


def test_ball_weights_uses_skew_join_for_hot_key(spark, crowded):
    skew_join_options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": 64,
    }
    with set_options(spark, skew_join_options), override_limits(
        spark, broadcast_rows=10
    ):
        assert "skew=true" in get_executed_plan(balls.ball_weights(crowded, crowded, 1))


def test_nearest_center_join_handles_skew_on_both_sides(crowded):
    centers_df = crowded.withColumnRenamed("point_id", "center_id")
    matched_df = nearest.nearest_center(crowded, centers_df)
    assert matched_df.where(
        "center_id <> if(point_id % 3 = 0, 0, point_id) OR distance > 0"
    ).isEmpty()


def test_farthest_first_respects_task_row_limit(spark, crowded):
    original_picks_of = coreset.picks_of

    def picks_with_row_limit(block, *args):
        if block.num_rows > 4000:
            raise MemoryError(block.num_rows)
        return original_picks_of(block, *args)

    grouped_df = crowded.withColumn("row", col("coords")[1])
    with override_limits(spark, task_rows=4000), mock.patch.object(
        coreset, "picks_of", picks_with_row_limit
    ):
        coreset_df = coreset.farthest_first(grouped_df, 5, by=["row"])
    assert coreset_df.agg(F.sum("weight"), count("*")).first() == (90_000, 1500)


def test_grid_summary_is_unchanged_by_multi_stage_merge(spark, crowded):
    expected = collect_dicts(summaries.build_grid_summary(crowded, 50))
    with override_limits(spark, task_rows=2000), mock.patch.object(
        summaries, "task_count"
    ) as mock_task_count:
        mock_task_count.return_value = 1000
        assert_same_rows(summaries.build_grid_summary(crowded, 50), expected)
    assert len(expected) <= 50 and sum(row["weight"] for row in expected) == 90_000


def test_results_are_correct_after_task_retries(spark, any_plan):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss made up for the test")

    points = make_lattice_points(1, 120)
    points_df = filter_valid_points(make_points_df(spark, points), 2).coalesce(2)
    flaky_df = points_df.mapInArrow(fail_first_attempt, points_df.schema)
    expected = slow.build_center_rows(slow.two_round(points, 3, 4, 2), points, 4)[0][
        "objective"
    ]
    assert (
        kcenter.two_round_kcenter(flaky_df, 3, 4, 2).objective(flaky_df, 4) == expected
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in scratch.stage(spark.range(3), "numbers").inputFiles()[0]
    assert scratch.get_scratch_dir(spark) == scratch.get_scratch_dir(spark)


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_limits_scale_down_with_dimension_and_must_be_positive(spark):
    assert get_limits(spark, 64).task_rows == Limits.task_rows // 8
    with override_limits(spark, tile_rows=0), pytest.raises(
        ValueError, match="tile_rows"
    ):
        get_limits(spark)
