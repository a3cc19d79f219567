"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from reachwise.operators.popularity import PAIR_COLUMNS, with_total_row
from reachwise.operators.trends import with_period_start

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%. Low-cardinality sketches
# are much smaller and nearly exact.
HLL_LG_CONFIG_K = 14


def _hll_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def approx_popularity(purchases: DataFrame) -> DataFrame:
    """Count each product's purchases and estimate its distinct buyers."""
    return purchases.groupBy("product_id").agg(
        count("*").alias("num_purchases"),
        hll_sketch_estimate(_hll_sketch("customer_id")).alias("popularity_estimate"),
    )


def approx_pair_count(purchases: DataFrame, by: str) -> DataFrame:
    """Count purchases and estimate distinct pairs, for each group and overall, in one scan."""
    group_sketches = purchases.groupBy(by).agg(
        count("*").alias("num_purchases"),
        _hll_sketch(xxhash64(*PAIR_COLUMNS)).alias("pairs"),
    )
    total = group_sketches.agg(
        coalesce(F.sum("num_purchases"), lit(0)).alias("num_purchases"),
        hll_union_agg("pairs").alias("pairs"),
    )
    estimate = hll_sketch_estimate("pairs")
    return (
        with_total_row(group_sketches, total)
        .withColumn("pairs_estimate", estimate)
        .drop("pairs")
    )


def build_monthly_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a bounded-size sketch of distinct ``buyers`` for each product and month."""
    monthly = with_period_start(purchases, "month").groupBy("product_id", "month")
    return monthly.agg(_hll_sketch("customer_id").alias("buyers"))


def roll_up_sketches(monthly_sketches: DataFrame, period: str = "quarter") -> DataFrame:
    """Estimate popularity per ``quarter`` or ``year`` by merging monthly sketches."""
    return monthly_sketches.groupBy(
        "product_id", trunc("month", period).alias(period)
    ).agg(
        count("*").cast("int").alias("num_months"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("popularity_estimate"),
    )
