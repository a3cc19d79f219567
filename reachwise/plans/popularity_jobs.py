"""Jobs that build popularity reports from transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from reachwise.frames import create_local_dataframe
from reachwise.operators.popularity import (
    ALL_COUNTRIES,
    PAIR_COLUMNS,
    has_positive_quantity,
    in_country,
    popularity,
    product_listing,
    report_entries,
)
from reachwise.scratch import checkpoint
from reachwise.settings import task_count
from reachwise.sources import files, quarantine
from reachwise.sources.tables import write_table
from reachwise.sources.text import read_lines
from reachwise.sources.transactions import parse_transactions

# Templates for the report's header lines.
ROW_COUNT_TEMPLATE = "Number of rows = {}"
PAIR_COUNT_TEMPLATE = "Product-Customer Pairs = {}"
TOP_HEADING_TEMPLATE = "Top {} Products and their Popularities"


@dataclass(frozen=True)
class PopularityReport:
    """The result of a popularity run.

    Attributes:
        entries: ``product_id``, ``place``, ``popularity`` and the formatted ``entry``.
        heading: The report's header lines.
        num_rows: Number of input lines across all countries, including bad and blank ones.
        num_bad: Number of quarantined lines.
        num_pairs: Number of distinct product-customer pairs among the purchases.
    """

    entries: DataFrame
    heading: list[str]
    num_rows: int
    num_bad: int
    num_pairs: int

    def table(self) -> DataFrame:
        """Return the entries with the three counts on every row."""
        names = ("num_rows", "num_bad", "num_pairs")
        return self.entries.withColumns(
            {n: lit(getattr(self, n)).cast("long") for n in names}
        )


def _classify_lines(parsed: DataFrame, country: str) -> DataFrame:
    """Keep the product-customer pair for purchases and the raw text for bad lines.

    A non-integer customer id makes a line bad only if it would otherwise have been counted.
    """
    is_eligible = (
        ~quarantine.is_bad_line() & has_positive_quantity() & in_country(country)
    )
    customer_error = when(is_eligible & col("customer_id").isNull(), "bad_customer")
    classified = parsed.select(
        *(when(is_eligible, col(name)).alias(name) for name in PAIR_COLUMNS),
        "file_name",
        "line",
        coalesce("reason", customer_error).alias("reason"),
    )
    source_file = when(quarantine.is_bad_line(), col("file_name"))
    return quarantine.clear_valid_line_text(classified).withColumn(
        "file_name", source_file
    )


def _aggregate_line_counts(classified: DataFrame) -> DataFrame:
    """Count ``lines`` and ``popularity`` per product, and the occurrences of each bad line.

    Bad lines are counted per input chunk, so that no row later explodes into more rows than one
    task can handle.
    """
    chunk_id = when(
        quarantine.is_bad_line(), shiftright(monotonically_increasing_id(), 16)
    )
    group_keys = ["product_id", "file_name", "line", "reason", "run"]
    return (
        classified.withColumn("run", chunk_id)
        .groupBy(*group_keys, "customer_id")
        .count()
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("lines"), count("customer_id").alias("popularity"))
    )


def run_popularity_job(
    spark: SparkSession,
    path: str,
    output: str,
    num_products: int,
    country: str = ALL_COUNTRIES,
    strict: bool = False,
) -> PopularityReport:
    """Read transaction files once and report the number of distinct buyers per product.

    The report is written to ``<output>/report`` as text files ordered by name, and malformed
    lines are written to ``<output>/quarantine``.

    Args:
        num_products: How many top products to report. 0 lists all products in lexicographic order,
            and a negative number reports only the row and pair counts.
        country: Count only purchases from this country, or ``all``.
        strict: Fail on a malformed line instead of quarantining it.
    """
    line_counts = checkpoint(
        _aggregate_line_counts(
            _classify_lines(parse_transactions(read_lines(spark, path)), country)
        )
    )
    occurrences = explode(sequence(lit(1), col("lines")))
    quarantine.quarantine_bad_lines(
        line_counts.where(quarantine.is_bad_line()).select("*", occurrences),
        output,
        strict,
    )
    count_columns = (
        "lines",
        when(quarantine.is_bad_line(), col("lines")),
        "popularity",
    )
    num_rows, num_bad, num_pairs = (
        total or 0 for total in line_counts.agg(*map(F.sum, count_columns)).first()
    )
    product_popularity = line_counts.where(col("popularity") > 0).select(
        "product_id", "popularity"
    )
    entries = report_entries(product_popularity, num_products)

    heading = [
        ROW_COUNT_TEMPLATE.format(num_rows),
        PAIR_COUNT_TEMPLATE.format(num_pairs),
    ]
    if num_products > 0:
        heading.append(TOP_HEADING_TEMPLATE.format(num_products))
    heading_rows = [
        {"place": position, "entry": line}
        for position, line in enumerate(heading, -len(heading))
    ]
    report_lines = create_local_dataframe(
        spark, heading_rows, "place bigint, entry string"
    ).unionByName(entries.select("place", "entry"))
    report_path = files.mark_managed_output(spark, f"{output}/report")
    report_lines.orderBy("place").select("entry").write.mode("overwrite").text(
        report_path
    )
    return PopularityReport(entries, heading, num_rows, num_bad, num_pairs)


def write_country_listings(purchases: DataFrame, output: str) -> DataFrame:
    """Write each country's full product listing to its own partition of ``<output>/listings``.

    The partition value is the sanitized country name plus a hash, so that countries which differ
    only in case, whitespace or Unicode form do not collide on any file system.
    """
    with_country = purchases.where(col("country").isNotNull())
    listings = product_listing(popularity(with_country, ["country"]), ["country"])
    sanitized_country = regexp_replace(substring("country", 1, 64), "[^A-Za-z0-9]", "_")
    partition_value = concat_ws("-", sanitized_country, F.hex(xxhash64("country")))
    sorted_listings = (
        listings.withColumn("listing", partition_value)
        .repartitionByRange(task_count(purchases.sparkSession), "listing", "place")
        .sortWithinPartitions("listing", "place")
    )
    return write_table(sorted_listings, f"{output}/listings", "listing").drop("listing")
