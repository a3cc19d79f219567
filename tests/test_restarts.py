"""Test that stateful batch jobs produce the same result when interrupted, replayed or resumed."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, input_file_name

from reachwise.errors import InputError
from reachwise.plans.incremental import (
    CoresetStore,
    PopularityStore,
    iter_quarterly_batches,
)
from reachwise.plans.resume import resume_two_round
from reachwise.queries import ongoing_sql, retail_sql
from reachwise.sources.tables import read_table
from tests import brute_force as slow
from tests.brute_force import Points, make_lattice_points
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    fail_before_commit,
    get_executed_plan,
    make_points_df,
    collect_dicts,
)


@pytest.mark.parametrize("table", ["pairs", "popularity"])
def test_interrupted_batch_completes_on_retry(spark, awkward, tmp_path, table):
    transactions = read_table(spark, awkward.folder, "invoice_lines")
    batches = list(iter_quarterly_batches(transactions, "received_on"))
    store = PopularityStore(spark, str(tmp_path))
    store.apply(*batches[0])
    with fail_before_commit(f"/{table}/"), pytest.raises(InjectedFailure):
        store.apply(*batches[1])

    store = PopularityStore(spark, str(tmp_path))
    with pytest.raises(InputError, match="cut short"):
        store.apply(*batches[2])
    for batch in batches + batches[1:2]:
        store.apply(*batch)
    assert_same_rows(
        store.popularity(), awkward.sql(ongoing_sql.POPULARITY_INCREMENTAL_MERGE)
    )
    assert_same_rows(store.pairs(), awkward.sql(retail_sql.DISTINCT_PAIRS))
    with pytest.raises(InputError, match="older"):
        store.apply(date(2020, 1, 1), batches[0][1])


def test_replayed_batch_adds_only_new_pairs(spark, tmp_path):
    def make_purchases(*pairs):
        rows = [(*pair, 1) for pair in pairs]
        return spark.createDataFrame(
            rows, "product_id string, customer_id int, quantity int"
        )

    store = PopularityStore(spark, str(tmp_path))
    q1, q2 = date(2025, 1, 1), date(2025, 4, 1)
    store.apply(q1, make_purchases(("A", 1)))
    store.apply(q1, make_purchases(("A", 1), ("A", 2), ("B", 3)))
    store.apply(q2, make_purchases(("A", 2), ("C", 1)))
    store.apply(q1, make_purchases(("A", 1), ("C", 4)))
    expected = [("A", 2, q1, q1), ("B", 1, q1, q1), ("C", 2, q1, q2)]
    assert (
        sorted(store.popularity().collect()) == expected and store.pairs().count() == 5
    )


def test_each_batch_reads_only_its_own_files(spark, awkward):
    transactions = read_table(spark, awkward.folder, "invoice_lines")
    seen_files = set()
    row_count = 0
    for _, batch in iter_quarterly_batches(transactions, "received_on"):
        assert "PartitionFilters: [isnotnull(_quarter" in get_executed_plan(batch)
        files = {name for (name,) in batch.select(input_file_name()).collect()}
        assert files and seen_files.isdisjoint(files)
        seen_files = seen_files | files
        row_count = row_count + spark.read.parquet(*files).count()
    assert row_count == transactions.count()


def test_replayed_batch_overwrites_its_coreset_points(spark, tmp_path):
    points = make_lattice_points(1, 100)
    batch_dates = [date(2025, month, 1) for month in (1, 2, 3)]
    batch_slices = (slice(3), slice(3, 60), slice(60, 100))
    store = CoresetStore(spark, str(tmp_path), k=2, z=3, num_shards=2)
    for batch_date, batch_slice in zip(batch_dates, batch_slices):
        store.apply(batch_date, make_points_df(spark, points.take(batch_slice)))
    history = collect_dicts(store.history())
    assert {row["batch"]: row["total_weight"] for row in history} == {
        batch_dates[1]: 60,
        batch_dates[2]: 100,
    }

    store.apply(batch_dates[1], make_points_df(spark, points.take(slice(3, 50))))
    assert {row.total_weight for row in store.history().collect()} == {50, 90}
    store.apply(batch_dates[1], make_points_df(spark, points.take(batch_slices[1])))
    assert_same_rows(store.history(), history)
    with pytest.raises(InputError, match="another k"):
        CoresetStore(spark, str(tmp_path), k=3, z=3, num_shards=2)


@pytest.fixture
def uneven():
    """Points whose first shard is much denser than the second, forcing many radius guesses."""
    return Points.of([i * (1 if i % 2 == 0 else 20) for i in range(40)])


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def assert_uninterrupted_result(run, points):
    expected = slow.build_center_rows(slow.two_round(points, 2, 1, 2), points, 1)
    result = run.table("initial_guess", "final_guess", "num_guesses", "objective")
    assert expected[0]["num_guesses"] > 1
    assert_same_rows(
        result, [{name: row[name] for name in result.columns} for row in expected]
    )


def test_resume_skips_completed_stages(spark, tmp_path, uneven):
    points_df = make_points_df(spark, uneven)
    run = None
    num_calls = 0
    while run is None:
        mtimes_before = get_parquet_mtimes(tmp_path)
        num_calls = num_calls + 1
        run = resume_two_round(points_df, str(tmp_path), 2, 1, 2, max_stages=1)
        assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    assert num_calls == run.figures["num_guesses"] + 2
    assert_uninterrupted_result(run, uneven)


@pytest.mark.parametrize("stage", ["coreset", "guesses/2"])
def test_resume_recomputes_partially_written_stage(spark, tmp_path, uneven, stage):
    points_df = make_points_df(spark, uneven)
    with fail_before_commit(f"/{stage}/"), pytest.raises(InjectedFailure):
        resume_two_round(points_df, str(tmp_path), 2, 1, 2)
    for part_file in (tmp_path / stage).glob("*.parquet"):
        # Truncate the file to simulate an interrupted write.
        part_file.write_bytes(part_file.read_bytes()[:20])
    assert_uninterrupted_result(
        resume_two_round(points_df, str(tmp_path), 2, 1, 2), uneven
    )


def test_resume_requires_same_input_and_parameters(spark, tmp_path, uneven):
    points_df = make_points_df(spark, uneven)
    base_kwargs = {
        "points": points_df,
        "folder": str(tmp_path),
        "k": 2,
        "z": 1,
        "num_shards": 2,
    }
    resume_two_round(**base_kwargs, max_stages=1)
    shifted_df = points_df.withColumn("coords", array(col("coords")[0] + 1))
    for override in ({"points": shifted_df}, {"k": 3}, {"z": 0}, {"num_shards": 4}):
        with pytest.raises(InputError, match="another"):
            resume_two_round(**base_kwargs | override)
    assert (
        resume_two_round(**base_kwargs | {"points": points_df.repartition(3)})
        is not None
    )
