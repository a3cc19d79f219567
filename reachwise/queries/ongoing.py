"""Queries that update stored results incrementally: batch merges, resumed runs and streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from reachwise.operators import scoring
from reachwise.operators.kcenter import with_group_objectives
from reachwise.operators.nearest import nearest_center
from reachwise.operators.popularity import PAIR_COLUMNS
from reachwise.plans.incremental import (
    CoresetStore,
    PopularityStore,
    iter_quarterly_batches,
)
from reachwise.plans.resume import resume_two_round
from reachwise.points import filter_valid_points
from reachwise.queries.inputs import (
    MAP_DIMENSION,
    ACTIVE_PLAN_NO,
    SENSOR_DIMENSION,
    depots,
    restore_text_files_once,
    read_pickup_stream,
    read_pickups,
    read_sensor_readings,
)
from reachwise.scratch import new_scratch_path
from reachwise.sources.tables import read_table, stream_table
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


def popularity_incremental_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge invoice lines into stored tables in quarterly batches, replaying the last batch."""
    output = output or new_scratch_path(spark, "popularity-store")
    store = PopularityStore(spark, output)
    lines = read_table(spark, folder, "invoice_lines").select(
        *PAIR_COLUMNS, "quantity", "received_on"
    )
    batches = list(iter_quarterly_batches(lines, "received_on"))
    for batch_date, transactions in batches + batches[-1:]:
        store.apply(batch_date, transactions)
    return store.popularity()


def coreset_incremental_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge quarterly pickup batches into a stored coreset and return the centers after each."""
    output = output or new_scratch_path(spark, "coreset-store")
    store = CoresetStore(spark, output, k=10, z=100, num_shards=4)
    pickups = read_pickups(spark, folder).select("point_id", "coords", "received_on")
    for batch_date, points in iter_quarterly_batches(pickups, "received_on"):
        store.apply(batch_date, points)
    return store.history().select(
        "batch", "center_rank", "point_id", "final_guess", "total_weight"
    )


def two_round_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster sensor readings in three resumable runs: coresets, first guess, remaining stages."""
    output = output or new_scratch_path(spark, "run")
    points = read_sensor_readings(spark, folder)
    for max_stages in (1, 1, None):
        run = resume_two_round(
            points, output, k=9, z=200, num_shards=16, max_stages=max_stages
        )
    return run.table("initial_guess", "final_guess", "num_guesses", "objective")


def stream_transactions_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the transaction files as a stream and return per-file load statistics."""
    output = output or new_scratch_path(spark, "ingest")
    lines = stream_lines(
        spark, restore_text_files_once(spark, folder, "invoice_text", output)
    )
    return TransactionIngest(spark, output).catch_up(lines).result()


def stream_distinct_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the distinct product-customer pairs with their first and last purchase times."""
    output = output or new_scratch_path(spark, "pairs")
    job = PairHistory(spark, output)
    return job.catch_up(stream_table(spark, folder, "invoice_lines")).result()


def stream_top_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a live ranking of the five products with the most distinct buyers."""
    output = output or new_scratch_path(spark, "ranking")
    job = LiveTopProducts(spark, output, count=5)
    return job.catch_up(stream_table(spark, folder, "invoice_lines")).result()


def stream_daily_popularity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count distinct buyers per product and day, excluding purchases received over a week late."""
    output = output or new_scratch_path(spark, "days")
    job = DailyPopularity(spark, output, max_delay_days=7)
    return job.catch_up(stream_table(spark, folder, "invoice_lines")).result()


def stream_center_weights(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the daily pickup count and maximum pickup distance for each active depot."""
    output = output or new_scratch_path(spark, "loads")
    job = DailyDepotLoad(depots(spark, folder, ACTIVE_PLAN_NO), output)
    return job.catch_up(read_pickup_stream(spark, folder)).result()


def stream_uncovered_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for every pickup farther than 0.25 from its nearest active depot."""
    output = output or new_scratch_path(spark, "alerts")
    active_depots = depots(spark, folder, ACTIVE_PLAN_NO)
    job = UncoveredAlerts(active_depots, output, radius=0.25)
    return job.catch_up(read_pickup_stream(spark, folder)).result()


def stream_objective(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each fleet's exact covering radius, excluding 100 outliers per fleet."""
    output = output or new_scratch_path(spark, "fleets")
    job = FleetObjectives(depots(spark, folder, ACTIVE_PLAN_NO), output, z=100)
    return job.catch_up(read_pickup_stream(spark, folder)).result()


def stream_coreset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a weighted coreset of at most 1,000 points over the sensor reading stream."""
    output = output or new_scratch_path(spark, "coreset")
    points = filter_valid_points(
        stream_table(spark, folder, "sensor_points"), SENSOR_DIMENSION
    )
    job = StreamCoreset(spark, output, capacity=1000)
    coreset = job.catch_up(points).result()
    total_weight = coreset.agg(F.sum("weight")).scalar()
    max_reach = coreset.agg(F.max("reach")).scalar()
    return coreset.select(
        "point_id", "weight", total_weight.alias("n"), max_reach.alias("reach")
    )


def stream_kcenter_outliers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain 10 centers with 100 outliers over the pickup stream and score the final centers."""
    output = output or new_scratch_path(spark, "centers")
    job = StreamKCenter(spark, output, k=10, z=100, dimension=MAP_DIMENSION, factor=5)
    centers = job.catch_up(read_pickup_stream(spark, folder)).result()
    assigned = nearest_center(read_pickups(spark, folder), centers, "center_rank")
    objective = lit(scoring.objective(assigned, job.z)).cast("double")
    return centers.select("point_id", "n", objective.alias("objective"))


def _with_month(points: DataFrame) -> DataFrame:
    timestamped = points.where(col("picked_ts").isNotNull())
    return timestamped.withColumn(
        "month", trunc(col("picked_ts").cast("date"), "month")
    )


def stream_window_kcenter(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain and score 10 centers with 10 outliers for each monthly window of pickups."""
    output = output or new_scratch_path(spark, "monthly-centers")
    job = StreamKCenter(
        spark, output, k=10, z=10, dimension=MAP_DIMENSION, factor=6, group="month date"
    )
    centers = job.catch_up(_with_month(read_pickup_stream(spark, folder))).result()
    scored = with_group_objectives(
        centers, _with_month(read_pickups(spark, folder)), job.by, job.k, job.z
    )
    return scored.select("month", "point_id", "n", "objective")
