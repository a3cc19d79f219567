"""Queries on raw text files: ingestion, audits and the three end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachwise.frames import union_all
from reachwise.plans import studies
from reachwise.plans.kcenter_jobs import run_direct_job, run_two_round_job
from reachwise.plans.popularity_jobs import run_popularity_job
from reachwise.points import axis_columns
from reachwise.queries.inputs import MAP_DIMENSION, SENSOR_DIMENSION, restore_text_files
from reachwise.scratch import new_scratch_path
from reachwise.sources.point_files import audit_points, load_points, read_points
from reachwise.sources.tables import read_table
from reachwise.sources.transactions import audit_transactions, load_transactions

_SEARCH = ("initial_guess", "final_guess", "num_guesses", "objective")


def popularity_top_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the five products with the most distinct buyers in the transaction files."""
    output = output or new_scratch_path(spark, "top")
    path = restore_text_files(spark, folder, "invoice_text")
    return run_popularity_job(spark, path, output, num_products=5).table()


def popularity_listing_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List every product bought in Velmora, from the transaction files, ordered by product id."""
    output = output or new_scratch_path(spark, "listing")
    path = restore_text_files(spark, folder, "invoice_text")
    return run_popularity_job(
        spark, path, output, num_products=0, country="Velmora"
    ).table()


def direct_kcenter_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select 10 centers from all points in the location files, ignoring 100 outliers."""
    output = output or new_scratch_path(spark, "direct")
    path = restore_text_files(spark, folder, "location_text")
    run = run_direct_job(spark, path, output, k=10, z=100, dimension=MAP_DIMENSION)
    return run.table("n", "k", "z", *_SEARCH)


def two_round_kcenter_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select 9 centers for the sensor files using 16 coresets, ignoring 200 outliers."""
    output = output or new_scratch_path(spark, "two-round")
    path = restore_text_files(spark, folder, "sensor_text")
    run = run_two_round_job(
        spark, path, output, k=9, z=200, num_shards=16, dimension=SENSOR_DIMENSION
    )
    return run.table("n", "k", "z", "num_shards", *_SEARCH)


def direct_vs_two_round(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare direct and coreset-based clustering on the location files."""
    output = output or new_scratch_path(spark, "comparison")
    path = restore_text_files(spark, folder, "location_text")
    points = read_points(spark, path, output, MAP_DIMENSION).points
    return studies.direct_vs_two_round(points, k=10, z=100, num_shards=16)


def transactions_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the transaction files into a typed table, quarantining malformed lines."""
    output = output or new_scratch_path(spark, "transactions")
    path = restore_text_files(spark, folder, "invoice_text")
    return load_transactions(spark, path, output)


def points_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the sensor files into a table of points with ids, quarantining invalid lines."""
    output = output or new_scratch_path(spark, "points")
    path = restore_text_files(spark, folder, "sensor_text")
    points = load_points(spark, path, output, SENSOR_DIMENSION)
    return points.select("point_id", *axis_columns(SENSOR_DIMENSION))


def transaction_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchase, filtered-out and malformed lines in each transaction file."""
    return audit_transactions(read_table(spark, folder, "invoice_text"))


def point_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and numeric lines per point file and dimension."""
    lines = union_all(
        read_table(spark, folder, name).withColumn("source", lit(name))
        for name in ("sensor_text", "location_text")
    )
    return audit_points(lines, by=["source", "file_name"])
