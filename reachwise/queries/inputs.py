"""Readers that load tables from a data directory and prepare them for the operators."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachwise.operators import popularity
from reachwise.points import filter_valid_points, filter_valid_weighted_points
from reachwise.scratch import new_scratch_path
from reachwise.sources import files
from reachwise.sources.stores import COMMIT_MARKER
from reachwise.sources.tables import read_table, stream_table
from reachwise.sources.text import restore_files

MAP_DIMENSION = 2
SENSOR_DIMENSION = 7
ACTIVE_PLAN_NO = 1


def read_purchases(
    spark: SparkSession, folder: str, country: str = popularity.ALL_COUNTRIES
) -> DataFrame:
    """Return the invoice lines that are purchases."""
    return popularity.filter_purchases(
        read_table(spark, folder, "invoice_lines"), country
    )


def read_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickups with valid coordinates."""
    return filter_valid_points(read_table(spark, folder, "pickups"), MAP_DIMENSION)


def read_fleet_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid pickups with a non-null ``fleet_id``."""
    return read_pickups(spark, folder).where(col("fleet_id").isNotNull())


def read_pickup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming DataFrame of pickups with valid coordinates."""
    return filter_valid_points(stream_table(spark, folder, "pickups"), MAP_DIMENSION)


def read_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensor readings with a valid value in every channel."""
    return filter_valid_points(
        read_table(spark, folder, "sensor_points"), SENSOR_DIMENSION
    )


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand sites with valid coordinates and a valid weight."""
    return filter_valid_weighted_points(
        read_table(spark, folder, "demand_sites"), MAP_DIMENSION
    )


def read_site_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand sites with valid coordinates, regardless of weight."""
    return filter_valid_points(read_table(spark, folder, "demand_sites"), MAP_DIMENSION)


def depots(spark: SparkSession, folder: str, plan_no: int | None = None) -> DataFrame:
    """Return the depots with valid coordinates, optionally filtered by ``plan_no``."""
    depots_df = filter_valid_points(read_table(spark, folder, "depots"), MAP_DIMENSION)
    return depots_df if plan_no is None else depots_df.where(col("plan_no") == plan_no)


def restore_text_files(spark: SparkSession, folder: str, name: str) -> str:
    """Restore an archived table of lines as text files and return their directory."""
    return restore_files(read_table(spark, folder, name), new_scratch_path(spark, name))


def restore_text_files_once(
    spark: SparkSession, folder: str, name: str, output: str
) -> str:
    """Like :func:`restore_text_files`, but restore the files only once per ``output``.

    Streaming file sources track processed files by path, so paths must be stable across runs.
    """
    markers = files.glob_paths(spark, f"{output}/{name}-*/{COMMIT_MARKER}")
    if not markers:
        path = restore_files(
            read_table(spark, folder, name), f"{output}/{name}-{uuid.uuid4().hex}"
        )
        files.write_text(spark, f"{path}/{COMMIT_MARKER}", "")
        markers = files.glob_paths(spark, f"{path}/{COMMIT_MARKER}")
    return markers[0].removesuffix(f"/{COMMIT_MARKER}")
