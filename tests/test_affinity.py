"""Test product affinity: partition sizing, shuffles, join pruning and edge-case rows."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, explode, lit

from reachwise.frames import create_local_dataframe
from reachwise.operators import affinity, popularity
from tests.support import get_executed_plan, override_limits

LINE_SCHEMA = "transaction_id string, customer_id long, product_id string, quantity int"


def make_baskets_df(spark, num_customers, products):
    """Return one basket of the same products for each customer."""
    return spark.range(num_customers, numPartitions=1).select(
        col("id").alias("customer_id"),
        col("id").cast("string").alias("transaction_id"),
        explode(lit(list(products))).alias("product_id"),
    )


def get_shuffle_partition_counts(plan, key):
    """Return the number of partitions of every shuffle whose first key is ``key``."""
    pattern = rf"[-+] Exchange hashpartitioning\({key}#.*?, (\d+)\)"
    return [int(count) for count in re.findall(pattern, plan)]


@pytest.mark.parametrize("num_customers", [100, 200])
def test_pairs_are_shuffled_once_with_partitions_sized_by_pair_count(
    spark, num_customers
):
    purchases = make_baskets_df(spark, num_customers, map(str, range(25)))
    num_pairs = 300 * num_customers
    with override_limits(spark, task_rows=2000):
        pairs = affinity.basket_pair_popularity(purchases, 3)
    plan = get_executed_plan(pairs)
    (pair_partitions,), (agg_partitions,) = get_shuffle_partition_counts(
        plan, "customer_id"
    ), get_shuffle_partition_counts(plan, "product_a")
    assert num_pairs / pair_partitions <= 2000 and num_pairs / agg_partitions <= 1000
    assert [row[2:] for row in pairs.collect()] == [
        (num_customers, num_customers)
    ] * 300


def test_partition_sizing_includes_pairs_from_large_baskets(spark):
    with override_limits(spark, task_rows=2000):
        pairs = affinity.basket_pair_popularity(
            make_baskets_df(spark, 100, map(str, range(25))), 3, 8
        )
    assert (
        300
        * 100
        / get_shuffle_partition_counts(get_executed_plan(pairs), "product_a")[0]
        <= 1000
    )
    assert [row[2:] for row in pairs.collect()] == [(100, 100)] * 300


def test_skewed_pair_uses_salted_aggregation(spark):
    purchases = make_baskets_df(spark, 3000, "AB").union(make_baskets_df(spark, 3, "C"))
    with override_limits(spark, task_rows=1000):
        pairs = affinity.basket_pair_popularity(
            purchases.union(make_baskets_df(spark, 2, "D")), 3
        )
    assert re.search(
        r"hashpartitioning\(product_a#\d+, product_b#\d+, part#",
        get_executed_plan(pairs),
    )
    assert sorted(pairs.collect()) == [
        ("A", "B", 3000, 3000),
        ("A", "C", 3, 3),
        ("B", "C", 3, 3),
    ]


@pytest.mark.parametrize("block_rows", [1, 1000], ids=["in parts", "whole"])
def test_pairs_ignore_nulls_returns_and_duplicate_lines(spark, block_rows):
    baskets = [("T", 1), ("U", 1), ("T", 2), ("", 3), (None, 4), ("T", None)]
    rows = [
        (*basket, product, 1) for basket in baskets for product in ("A", "A", "", None)
    ]
    rows += [("T", 1, "B", 1), ("U", 1, "B", 1), ("T", 2, "B", 1), ("", 3, "B", -1)]
    rows += [(f"alone {n}", 5, "A" * (n % 2), 1) for n in range(20)]
    purchases = popularity.filter_purchases(spark.createDataFrame(rows, LINE_SCHEMA))
    with override_limits(spark, block_rows=block_rows):
        assert affinity.basket_pair_popularity(purchases, 3).collect() == [
            ("", "A", 3, 4)
        ]
        assert affinity.basket_pair_popularity(purchases, 4).collect() == []
        assert affinity.basket_pair_popularity(purchases.limit(0), 3).collect() == []


def make_purchases_df(spark, buyers):
    rows = [
        {"product_id": name, "customer_id": buyer}
        for name in buyers
        for buyer in buyers[name]
    ]
    return create_local_dataframe(spark, rows, "product_id string, customer_id long")


def brute_force_overlap_ranking(buyers, num_products, num_neighbors):
    """Return the expected ranking by brute-force Jaccard similarity of the products' buyer sets."""
    buyers, rows = {product: set(buyers[product]) for product in sorted(buyers)}, []
    for product in sorted(buyers, key=lambda name: -len(buyers[name]))[:num_products]:
        buyer_ids = buyers[product]
        overlaps = [
            (
                other,
                len(buyer_ids & other_ids),
                len(buyer_ids & other_ids) / len(buyer_ids | other_ids),
            )
            for other, other_ids in buyers.items()
            if other != product and buyer_ids & other_ids
        ]
        overlaps.sort(key=lambda overlap: -overlap[2])
        rows += [
            (product, rank, *row)
            for rank, row in enumerate(overlaps[:num_neighbors], 1)
        ]
    return sorted(rows)


def check_overlap_and_get_joined_pairs(spark, buyers, num_products, num_neighbors):
    """Verify the overlap ranking and return the product-customer pairs fed to the customer join."""
    captured_dfs = []

    def spy_distinct_pairs(purchases):
        captured_dfs.append(popularity.distinct_pairs(purchases))
        return captured_dfs[-1]

    with mock.patch.object(affinity, "distinct_pairs", spy_distinct_pairs):
        ranked = affinity.top_product_overlap(
            make_purchases_df(spark, buyers), num_products, num_neighbors
        )
    assert sorted(ranked.collect()) == brute_force_overlap_ranking(
        buyers, num_products, num_neighbors
    )
    return [pair for pairs in captured_dfs for pair in pairs.collect()]


def test_prunes_products_too_rare_to_rank_before_join(spark):
    common = {f"common {n}": range(100 - n) for n in range(8)}
    rare = {f"rare {n}": range(n, n + 5) for n in range(90)}
    assert {
        pair.product_id
        for pair in check_overlap_and_get_joined_pairs(spark, common | rare, 2, 2)
    } <= set(common)


def test_prunes_customers_without_top_products_when_popularity_is_uniform(spark):
    buyers = {f"{n:03}": (n % 100, 100 + n % 101) for n in range(300)}
    assert len(check_overlap_and_get_joined_pairs(spark, buyers, 2, 2)) < 30


def test_rare_product_tied_for_last_rank_is_not_pruned(spark):
    # Every other product has a Jaccard similarity of 1/7, the upper bound for one with ten buyers.
    buyers = {"top": range(70), "A": range(10)} | dict.fromkeys("BCD", range(55, 105))
    assert brute_force_overlap_ranking(buyers, 1, 1) == [("top", 1, "A", 10, 15 / 105)]
    assert ("A", 0) in check_overlap_and_get_joined_pairs(spark, buyers, 1, 1)


def test_rare_product_is_not_pruned_when_too_few_top_products_overlap(spark):
    buyers = {"apart": range(100, 160), "rare": [100]} | dict.fromkeys(
        "ABCDEFG", range(50)
    )
    assert ("rare", 100) in check_overlap_and_get_joined_pairs(spark, buyers, 2, 2)


def test_overlaps_match_brute_force_on_random_buyers(spark, any_plan):
    sample_ids = random.Random(1).sample
    buyers = {
        str(n): sample_ids(range(n % 3 * 50, n % 3 * 50 + 70), 60 - n)
        for n in range(60)
    }
    assert check_overlap_and_get_joined_pairs(spark, buyers, 3, 4)


def test_overlaps_ignore_nulls_returns_and_duplicate_lines(spark):
    rows = [
        (None, buyer, product, 1)
        for buyer in (1, 1, None)
        for product in ("", "A", None)
    ]
    rows += [("T", 2, "A", 1), ("T", 2, "", 0), ("T", 1, "B", -1), ("T", 3, "alone", 1)]
    purchases = popularity.filter_purchases(spark.createDataFrame(rows, LINE_SCHEMA))
    expected = [("", 1, "A", 1, 0.5), ("A", 1, "", 1, 0.5)]
    assert sorted(affinity.top_product_overlap(purchases, 5, 10).collect()) == expected
    for args in [(purchases.limit(0), 5, 10), (purchases, 0, 10), (purchases, 5, 0)]:
        assert affinity.top_product_overlap(*args).collect() == []
