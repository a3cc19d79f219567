"""Transaction files: eight comma-separated fields per line, with no header and no quoting.

The files are read as text rather than CSV, because the CSV reader drops blank lines and turns
empty fields into nulls, and every line has to be accounted for.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, get, size, split, when
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reachwise.functions.parsing import parse_as
from reachwise.sources import quarantine
from reachwise.sources.tables import write_table
from reachwise.sources.text import read_lines

TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("product_id", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns and add a rejection ``reason`` for malformed lines.

    A line is malformed if it has too few fields (``short_line``) or its quantity is not an integer
    (``bad_quantity``). Any other field that fails to parse is null. Strings are kept verbatim,
    and extra fields are ignored.
    """
    num_fields = len(TRANSACTION_SCHEMA)
    # Exploding a one-element array blocks predicate pushdown, so each line is split only once.
    split_df = lines.withColumn(
        "_fields", explode(array(split("line", ",", num_fields + 1)))
    )
    typed_df = split_df.withColumns(
        {
            field.name: parse_as(get("_fields", index), field.dataType)
            for index, field in enumerate(TRANSACTION_SCHEMA)
        }
    )
    reason = when(size("_fields") < num_fields, "short_line").when(
        col("quantity").isNull(), "bad_quantity"
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


def with_status(parsed_df: DataFrame) -> DataFrame:
    """Add the ``status`` partition column (``loaded`` or ``quarantined``) to parsed lines.

    Writing both partitions together needs only one pass over the text and one commit.
    """
    status = when(quarantine.is_bad_line(), "quarantined").otherwise("loaded")
    return quarantine.clear_valid_line_text(parsed_df).withColumn("status", status)


def select_loaded_rows(df: DataFrame) -> DataFrame:
    """Return the typed rows from a table's ``status=loaded`` partition."""
    return df.where(col("status") == "loaded").select(
        "file_name", *TRANSACTION_SCHEMA.names
    )


def load_transactions(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load transaction files into ``<output>/transactions`` and return the typed rows.

    Typed rows go to the ``status=loaded`` partition and malformed lines to ``status=quarantined``.
    A rerun overwrites both. If ``strict``, a malformed line fails the run before it writes.
    """
    parsed_df = parse_transactions(read_lines(spark, path))
    if strict:
        quarantine.fail_on_bad_line(parsed_df)
    return select_loaded_rows(
        write_table(with_status(parsed_df), f"{output}/transactions", "status")
    )


def audit_transactions(lines: DataFrame) -> DataFrame:
    """Count each file's numbered lines by how the popularity job would classify them."""
    verdict = (
        when(quarantine.is_bad_line(), col("reason"))
        .when(col("quantity") <= 0, "not_positive")
        .when(col("customer_id").isNull(), "bad_customer")
        .otherwise("purchase")
    )
    return (
        parse_transactions(lines)
        .groupBy("file_name", verdict.alias("verdict"))
        .agg(count("*").alias("num_lines"), F.min("line_no").alias("first_line_no"))
    )
