"""Retail queries on customer purchases and product popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reachwise.operators import affinity, recommendations, sketches, trends
from reachwise.operators import popularity as buyers
from reachwise.plans.popularity_jobs import write_country_listings
from reachwise.queries.inputs import read_purchases
from reachwise.scratch import new_scratch_path
from reachwise.sources.tables import read_table, write_table

COUNTRY = "Velmora"
TOP = 5


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoice lines before filtering."""
    return read_table(spark, folder, "invoice_lines").agg(count("*").alias("num_rows"))


def positive_quantity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice lines with a positive quantity."""
    return read_table(spark, folder, "invoice_lines").where(
        buyers.has_positive_quantity()
    )


def country_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice lines whose country is Velmora."""
    return read_table(spark, folder, "invoice_lines").where(buyers.in_country(COUNTRY))


def product_customer_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the product and customer of every purchase, including duplicates."""
    return read_purchases(spark, folder).select(*buyers.PAIR_COLUMNS)


def country_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Select the product and customer of every purchase in Velmora, including duplicates."""
    return read_purchases(spark, folder, COUNTRY).select(*buyers.PAIR_COLUMNS)


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product-customer pairs."""
    return buyers.distinct_pairs(read_purchases(spark, folder))


def pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct product-customer pairs."""
    return distinct_pairs(spark, folder).agg(count("*").alias("num_pairs"))


def row_and_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, purchases and distinct pairs for each country and overall."""
    return buyers.row_and_pair_counts(
        read_table(spark, folder, "invoice_lines"), by="country"
    )


def popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers per product."""
    return buyers.popularity(read_purchases(spark, folder))


def popularity_two_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers per product within each partition, then sum the partial counts."""
    return buyers.two_phase_popularity(read_purchases(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the five products with the most distinct buyers."""
    ranked = buyers.top_products(popularity(spark, folder), TOP)
    return ranked.select("place", "product_id", "popularity")


def popularity_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List every product with its distinct buyer count, sorted by product ID."""
    return popularity(spark, folder).orderBy("product_id")


def popularity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the five most popular products as report entries."""
    return buyers.report_entries(popularity(spark, folder), TOP).select(
        "product_id", "entry"
    )


def popularity_by_country(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each country's full product listing to its own directory."""
    output = output or new_scratch_path(spark, "listings")
    return write_country_listings(read_purchases(spark, folder), output)


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five products per country, with each product's share of the country's buyers."""
    return buyers.top_products_with_share(
        read_purchases(spark, folder), TOP, by="country"
    )


def warehouse_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each nation's five most popular parts from the normalised order tables."""
    table_names = ("lineitem", "orders", "customer", "nation")
    tables = (read_table(spark, folder, name) for name in table_names)
    buyer_counts = buyers.popularity(buyers.purchases_from_orders(*tables), ["country"])
    ranked = buyers.top_products(buyer_counts, TOP, ["country"])
    return ranked.select("country", "place", "product_id", "popularity")


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's five most popular products, with their rank in the previous month."""
    return trends.monthly_top_products(read_purchases(spark, folder), TOP)


def popularity_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's new and cumulative buyers by month."""
    return trends.popularity_growth(read_purchases(spark, folder))


def rolling_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's distinct buyers per week and over a rolling four-week window."""
    return trends.rolling_popularity(read_purchases(spark, folder), weeks=4)


def net_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's distinct buyers, both gross and net of returns."""
    return trends.net_popularity(read_table(spark, folder, "invoice_lines"))


def basket_pair_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that at least three customers each bought in a single transaction."""
    return affinity.basket_pair_popularity(
        read_purchases(spark, folder), min_customers=3
    )


def top_product_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten products most similar to each of the top five, by Jaccard index of buyers."""
    return affinity.top_product_overlap(
        read_purchases(spark, folder), TOP, num_others=10
    )


def greedy_reach_products(spark: SparkSession, folder: str) -> DataFrame:
    """Select ten products by greedy maximum coverage of distinct buyers."""
    return affinity.greedy_max_coverage(read_purchases(spark, folder), count=10)


def popularity_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each customer the top five products in their country they have not bought."""
    return recommendations.recommend_popular(
        read_purchases(spark, folder), TOP, by="country"
    )


def approx_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per product without materialising the distinct pairs."""
    return sketches.approx_popularity(read_purchases(spark, folder))


def approx_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct pair count per country and overall, to size an exact run."""
    return sketches.approx_pair_count(read_purchases(spark, folder), by="country")


def buyer_summary_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per product and roll them up into quarterly estimates."""
    output = output or new_scratch_path(spark, "buyers")
    monthly_sketches = sketches.build_monthly_buyer_sketches(
        read_purchases(spark, folder)
    )
    return sketches.roll_up_sketches(
        write_table(monthly_sketches, f"{output}/summaries")
    )
