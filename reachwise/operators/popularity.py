"""Product popularity: the number of distinct customers who bought a product.

Strings are compared exactly and sorted by code point. Rows are always deduplicated by product and
customer before counting. This avoids skew: a best seller is spread over all tasks until only
partial counts are left.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, isnan, lit, when

from reachwise.errors import require_at_least
from reachwise.frames import select_schema
from reachwise.kernels.blocks import blocks_of
from reachwise.operators.ranking import top_n_per_group, number_rows
from reachwise.settings import get_limits

ALL_COUNTRIES = "all"
PAIR_COLUMNS = ("product_id", "customer_id")

# Format strings for one product in a ranking and in a full listing.
TOP_ENTRY_FORMAT = "Product %s Popularity %s; "
LISTING_ENTRY_FORMAT = "Product: %s Popularity: %s; "


def has_positive_quantity() -> Column:
    """Return a predicate that excludes returns and rows with a zero or null quantity."""
    return col("quantity") > 0


def in_country(country: str) -> Column:
    """Return a predicate matching rows from ``country``; ``all`` matches every row."""
    return lit(True) if country == ALL_COUNTRIES else col("country") == country


def is_purchase() -> Column:
    """Return a predicate requiring a positive quantity and non-null product and customer ids."""
    has_ids = col("product_id").isNotNull() & col("customer_id").isNotNull()
    return has_positive_quantity() & has_ids


def filter_purchases(
    transactions: DataFrame, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Keep the purchases made in ``country``."""
    return transactions.where(is_purchase() & in_country(country))


def distinct_pairs(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per product and customer among each group's purchases."""
    return purchases.select(*by, *PAIR_COLUMNS).distinct()


def popularity(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct buyers of every product among each group's purchases."""
    pairs = distinct_pairs(purchases, by)
    return pairs.groupBy(*by, "product_id").agg(F.count("*").alias("popularity"))


def two_phase_popularity(purchases: DataFrame) -> DataFrame:
    """Count each product's distinct pairs within each partition, then sum the partial counts.

    The result equals :func:`popularity`, and takes the same number of shuffles.
    """
    products = distinct_pairs(purchases).select("product_id")
    block_rows = get_limits(purchases.sparkSession).task_rows

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, block_rows):
            counts = pc.value_counts(block["product_id"]).flatten()
            yield pa.record_batch(counts, ["product_id", "popularity"])

    schema = select_schema(products, products.columns, "popularity bigint")
    partial_counts = products.mapInArrow(count_partition, schema)
    return partial_counts.groupBy("product_id").agg(
        F.sum("popularity").alias("popularity")
    )


def top_products(
    popularity_df: DataFrame, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each group's ``count`` most popular products, breaking ties by product id."""
    require_at_least(0, count=count)
    return top_n_per_group(
        popularity_df, count, "product_id", highest="popularity", by=by
    )


def product_listing(popularity_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number each group's products in lexicographic order, where ``10`` comes before ``9``."""
    return number_rows(popularity_df, ["product_id"], by)


def report_entries(popularity_df: DataFrame, count: int) -> DataFrame:
    """Return the products of a report with their ``place`` and formatted ``entry``.

    A positive ``count`` ranks that many products, 0 lists all of them and a negative one none.
    """
    if count == 0:
        products = product_listing(popularity_df)
        template = LISTING_ENTRY_FORMAT
    else:
        products = top_products(popularity_df, max(count, 0))
        template = TOP_ENTRY_FORMAT
    entry = format_string(template, "product_id", "popularity")
    return products.select("product_id", "place", "popularity", entry.alias("entry"))


def top_products_with_share(purchases: DataFrame, count: int, by: str) -> DataFrame:
    """Rank each group's products and add ``buyer_share``, their share of the group's buyers."""
    valid_purchases = purchases.where(col(by).isNotNull())
    buyer_counts = (
        valid_purchases.select(by, "customer_id").distinct().groupBy(by).count()
    )
    share = col("popularity") / col("count")
    return (
        top_products(popularity(valid_purchases, [by]), count, [by])
        .join(buyer_counts, by)
        .select(by, "place", "product_id", "popularity", share.alias("buyer_share"))
    )


def with_total_row(groups: DataFrame, total: DataFrame) -> DataFrame:
    """Append the one-row ``total`` to per-group aggregates, flagged by ``is_total``."""
    return groups.select(lit(False).alias("is_total"), "*").unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )


def row_and_pair_counts(transactions: DataFrame, by: str) -> DataFrame:
    """Count rows, purchases and distinct pairs for each group and for the whole table."""
    pair_keys = [when(is_purchase(), col(name)).alias(name) for name in PAIR_COLUMNS]
    # Both results reuse this shuffle; non-purchase rows are grouped under a null pair.
    per_group = transactions.groupBy(by, *pair_keys).agg(F.count("*").alias("rows"))
    overall = per_group.groupBy(*PAIR_COLUMNS).agg(F.sum("rows").alias("rows"))
    purchase_count = when(col("product_id").isNotNull(), col("rows"))
    counts = [
        coalesce(F.sum("rows"), lit(0)).alias("num_rows"),
        coalesce(F.sum(purchase_count), lit(0)).alias("num_purchases"),
        F.count("product_id").alias("num_pairs"),
    ]
    return with_total_row(per_group.groupBy(by).agg(*counts), overall.agg(*counts))


def purchases_from_orders(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Extract purchases from normalised order tables, with their buyer's country.

    The smaller tables are joined first, so the order lines are shuffled once.
    """
    quantity = col("l_quantity")
    valid_lines = lineitem.where(
        (quantity > 0)
        & ~isnan(quantity)
        & col("l_partkey").isNotNull()
        & ~col("l_returnflag").eqNullSafe("R")
    )
    customer_nations = customer.join(nation, col("c_nationkey") == col("n_nationkey"))
    customer_orders = orders.join(
        customer_nations, col("o_custkey") == col("c_custkey")
    )
    return valid_lines.join(
        customer_orders, col("l_orderkey") == col("o_orderkey")
    ).select(
        col("l_partkey").cast("string").alias("product_id"),
        col("o_custkey").alias("customer_id"),
        col("n_name").alias("country"),
    )
