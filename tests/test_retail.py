"""Test retail operators on small, hand-computed cases and on very large baskets."""

import pytest
from pyspark.sql.functions import col, lit

from reachwise.operators import affinity, popularity, sketches
from reachwise.plans.popularity_jobs import write_country_listings
from reachwise.queries import inputs, retail, retail_sql
from tests.support import assert_same_rows


@pytest.fixture
def transactions(spark):
    rows = [
        ("A", 1, 1, "IT"),
        ("A", 5, 1, "IT"),
        ("A", 2, 1, "DE"),
        ("A", 1, 2, "DE"),
        ("B", 0, 3, "IT"),
        ("B", -2, 4, "IT"),
        ("10", 1, 1, "IT"),
        ("9", 1, 1, "it"),
        ("C", 1, None, "IT"),
    ]
    schema = "product_id string, quantity int, customer_id long, country string"
    return spark.createDataFrame(rows, schema)


def entries(transactions, country, count):
    popularity_df = popularity.popularity(
        popularity.filter_purchases(transactions, country)
    )
    report_df = popularity.report_entries(popularity_df, count).orderBy("place")
    return "".join(row.entry for row in report_df.collect())


def test_ranking_breaks_ties_lexicographically(transactions):
    assert (
        entries(transactions, "all", 2)
        == "Product A Popularity 2; Product 10 Popularity 1; "
    )


def test_listing_filters_by_exact_country_match(transactions):
    assert (
        entries(transactions, "IT", 0)
        == "Product: 10 Popularity: 1; Product: A Popularity: 1; "
    )


def test_negative_count_returns_empty_report(transactions):
    assert entries(transactions, "all", -1) == ""


def test_empty_input_returns_zero_totals(transactions):
    empty_df = transactions.limit(0)
    assert popularity.row_and_pair_counts(empty_df, "country").collect() == [
        (True, None, 0, 0, 0)
    ]
    assert sketches.approx_pair_count(empty_df, "country").collect() == [
        (True, None, 0, 0)
    ]


def test_greedy_max_coverage_stops_when_all_customers_are_covered(transactions):
    selected_df = affinity.greedy_max_coverage(
        popularity.filter_purchases(transactions), 10
    )
    assert selected_df.collect() == [(1, "A", 2, 2)]


def test_popularity_listing_is_sorted_by_product_id(spark, awkward):
    listing_df = retail.popularity_listing(spark, awkward.folder)
    product_ids = [row.product_id for row in listing_df.collect()]
    assert product_ids == sorted(product_ids)


def test_similar_country_names_get_distinct_partition_directories(
    spark, awkward, tmp_path
):
    listings_df = write_country_listings(
        inputs.read_purchases(spark, awkward.folder), str(tmp_path)
    )
    partition_dirs = {path.name.lower() for path in tmp_path.glob("listings/*/")}
    assert len(partition_dirs) == listings_df.select("country").distinct().count() == 7


@pytest.mark.parametrize("block_size", [1, 4])
def test_large_basket_pairs_match_reference_sql(spark, awkward, any_plan, block_size):
    result = affinity.basket_pair_popularity(
        inputs.read_purchases(spark, awkward.folder), 3, block_size
    )
    assert_same_rows(result, awkward.sql(retail_sql.BASKET_PAIR_POPULARITY))


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    def make_basket(customer_id, size):
        product_col = col("id").cast("string").alias("product_id")
        return spark.range(size).select(
            lit(customer_id).alias("customer_id"), product_col
        )

    # Generating all pairs for either of the first two baskets would produce over a billion rows.
    purchases_df = (
        make_basket(1, 60_000).union(make_basket(2, 50_000)).union(make_basket(3, 3))
    )
    pairs_df = affinity.basket_pair_popularity(
        purchases_df.withColumn("transaction_id", lit("T")), 3
    )
    assert sorted(pairs_df.collect()) == [
        ("0", "1", 3, 3),
        ("0", "2", 3, 3),
        ("1", "2", 3, 3),
    ]


def test_approx_popularity_is_accurate_at_high_cardinality(spark):
    purchases_df = spark.range(600_000).select(
        (col("id") % 10).cast("string").alias("product_id"),
        (col("id") % 400_000).alias("customer_id"),
    )
    estimates = [
        row.popularity_estimate
        for row in sketches.approx_popularity(purchases_df).collect()
    ]
    assert estimates == pytest.approx([40_000] * 10, rel=0.05)
