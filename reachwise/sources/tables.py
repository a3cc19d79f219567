"""Read and write the Parquet tables in a data folder using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from reachwise.sources import files

_LINES_SCHEMA = "file_name string, line_no bigint, line string"

# The order and embedding schemas declare only the columns that the queries use.
SCHEMAS = {
    "invoice_lines": (
        "transaction_id string, product_id string, description string, quantity int,"
        " invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string,"
        " received_on date"
    ),
    "invoice_text": _LINES_SCHEMA,
    "sensor_text": _LINES_SCHEMA,
    "location_text": _LINES_SCHEMA,
    "pickups": (
        "point_id bigint, coords array<double>, fleet_id bigint, picked_ts timestamp_ntz,"
        " received_on date"
    ),
    "sensor_points": "point_id bigint, coords array<double>",
    "demand_sites": "point_id bigint, coords array<double>, weight bigint, territory_id bigint",
    "depots": "depot_id bigint, plan_no int, coords array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_returnflag string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}

# Approximate input size per core for one streaming micro-batch.
_STREAM_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, so a backlog is processed incrementally."""
    return _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    # A streaming source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(files.mark_managed_output(spark, path))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
