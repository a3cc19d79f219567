"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reachwise.errors import InputError
from reachwise.points import filter_valid_points
from reachwise.queries import inputs, ongoing_sql, retail_sql
from reachwise.sources.stores import SnapshotTable
from reachwise.sources.tables import stream_table
from reachwise.sources.text import stream_lines
from reachwise.streaming.clustering import StreamCoreset, StreamKCenter
from reachwise.streaming.coverage import (
    DailyDepotLoad,
    FleetObjectives,
    UncoveredAlerts,
)
from reachwise.streaming.retail import (
    DailyPopularity,
    LiveTopProducts,
    PairHistory,
    TransactionIngest,
)
from tests import brute_force as slow
from tests.brute_force import Points
from tests.support import (
    assert_same_rows,
    fail_before_commit,
    make_points_df,
    collect_dicts,
)


def run_with_failure_and_replay(spark, tables, name, folder, make_job):
    """Stream a table in three micro-batches, restarting the job for each.

    The second batch fails mid-write and is retried. The third is replayed, simulating Spark
    stopping after the batch was written but before it was committed to the checkpoint.
    """
    table = pq.read_table(f"{tables.folder}/{name}.parquet")
    source_dir = folder / f"{name}.parquet"
    source_dir.mkdir()

    def run_job():
        stream_df = stream_table(spark, str(folder), name)
        stream_df = (
            filter_valid_points(stream_df, 2) if name == "pickups" else stream_df
        )
        return make_job(str(folder / "job")).catch_up(stream_df)

    for batch_id in range(3):
        pq.write_table(
            table.take(np.arange(batch_id, table.num_rows, 3)),
            source_dir / f"{batch_id}.parquet",
        )
        if batch_id == 1:
            with fail_before_commit("/job/"), pytest.raises(StreamingQueryException):
                run_job()
        run_job()
    for commit_file in folder.glob("job/checkpoints/*/commits/*2*"):
        commit_file.unlink()
    return run_job()


@pytest.mark.parametrize(
    ("job", "parameters", "sql"),
    [
        (PairHistory, {}, ongoing_sql.STREAM_DISTINCT_PAIRS),
        (LiveTopProducts, {"count": 5}, retail_sql.TOP_PRODUCTS),
    ],
    ids=["pairs", "ranking"],
)
def test_transaction_streams(spark, awkward, tmp_path, job, parameters, sql):
    completed_job = run_with_failure_and_replay(
        spark,
        awkward,
        "invoice_lines",
        tmp_path,
        lambda folder: job(spark, folder, **parameters),
    )
    assert_same_rows(completed_job.result(), awkward.sql(sql))


def test_daily_popularity_stores_late_purchases_separately(spark, awkward, tmp_path):
    job = run_with_failure_and_replay(
        spark,
        awkward,
        "invoice_lines",
        tmp_path,
        lambda folder: DailyPopularity(spark, folder, 7),
    )
    late_sql = f"WITH {retail_sql.PURCHASES} FROM purchases WHERE received_on - invoice_ts::DATE > 7"
    assert_same_rows(job.result(), awkward.sql(ongoing_sql.STREAM_DAILY_POPULARITY))
    assert_same_rows(job.late_purchases().drop("day"), awkward.sql(late_sql))


@pytest.mark.parametrize(
    ("job", "parameters", "sql"),
    [
        (DailyDepotLoad, {}, ongoing_sql.STREAM_CENTER_WEIGHTS),
        (UncoveredAlerts, {"radius": 0.25}, ongoing_sql.STREAM_UNCOVERED_ALERTS),
        (FleetObjectives, {"z": 100}, ongoing_sql.STREAM_OBJECTIVE),
    ],
    ids=["loads", "alerts", "objectives"],
)
def test_depot_streams(spark, awkward, tmp_path, job, parameters, sql):
    depots = inputs.depots(spark, awkward.folder, 1)
    completed_job = run_with_failure_and_replay(
        spark,
        awkward,
        "pickups",
        tmp_path,
        lambda folder: job(depots, folder, **parameters),
    )
    assert_same_rows(completed_job.result(), awkward.sql(sql))
    with pytest.raises(InputError, match="another set of depots"):
        job(inputs.depots(spark, awkward.folder, 2), completed_job.folder, **parameters)


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    # Synthetic lines, one of them truncated.
    template = "1,A,CUP,{},2025-01-01 10:00:00,1.0,7,Velmora\n"
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    files = {
        "b.csv": 2 * template.format(3) + template.format(-1),
        "a 1.csv": template[:5],
    }
    for name, content in files.items():
        (source_dir / name).write_text(content)
        for _ in range(2):
            job = TransactionIngest(spark, str(tmp_path / "job"))
            job.catch_up(stream_lines(spark, str(source_dir)))
    assert sorted(job.result().collect()) == [("a 1.csv", 0, 1, 0), ("b.csv", 3, 0, 5)]
    assert job.stored().where("status = 'quarantined'").first().reason == "short_line"


@pytest.mark.parametrize("group", [None, "fleet_id bigint"])
def test_centers_are_independent_of_batch_boundaries(spark, awkward, tmp_path, group):
    def make_job(folder):
        return StreamKCenter(
            spark, folder, k=2, z=5, dimension=2, factor=8, group=group
        )

    baseline_job = make_job(str(tmp_path / "once")).catch_up(
        inputs.read_pickup_stream(spark, awkward.folder)
    )
    incremental_job = run_with_failure_and_replay(
        spark, awkward, "pickups", tmp_path, make_job
    )
    assert_same_rows(incremental_job.result(), collect_dicts(baseline_job.result()))
    cell_counts = (
        spark.read.parquet(str(tmp_path / "job/cells/slot-2"))
        .groupBy(*incremental_job.by)
        .count()
    )
    assert 0 < cell_counts.agg(F.max("count")).first()[0] <= incremental_job.capacity


def test_stream_kcenter_rejects_too_many_grid_dimensions(spark, tmp_path):
    with pytest.raises(InputError, match="too large"):
        StreamKCenter(spark, str(tmp_path), k=2, z=5, dimension=7)


def test_coreset_stays_bounded_and_accurate_under_data_drift(spark, tmp_path):
    rng = np.random.default_rng(1)
    job = StreamCoreset(spark, str(tmp_path), capacity=12)
    points = Points.of(
        rng.normal(size=(400, 3)) + np.linspace(0, 30, 400)[:, None] ** 2
    )
    for batch_id, indices in enumerate(np.split(np.arange(points.size), 8)):
        job.add_batch(make_points_df(spark, points.take(indices)), batch_id)
    job.add_batch(make_points_df(spark, points.take(indices)), batch_id)

    coreset_rows = collect_dicts(job.result())
    assert (
        len(coreset_rows) <= 12
        and sum(row["weight"] for row in coreset_rows) == points.size
    )
    for row in coreset_rows:
        assert (
            slow.ball_weights(np.array([row["coords"]]), points, row["reach"])
            >= row["weight"]
        )
    lower_bound = (
        slow.objective(points, slow.farthest_first_traversal(points, 6).coords, 0) / 2
    )
    assert max(row["reach"] for row in coreset_rows) <= 8 * lower_bound
    assert len(list((tmp_path / "coreset").iterdir())) == SnapshotTable.SLOTS
