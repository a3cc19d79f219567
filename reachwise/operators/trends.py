"""Product popularity over time and net of returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    trunc,
)

from reachwise.errors import require_at_least
from reachwise.frames import prepare_lookup_table
from reachwise.operators.popularity import (
    PAIR_COLUMNS,
    distinct_pairs,
    popularity,
    top_products,
)
from reachwise.scratch import checkpoint


def with_period_start(purchases: DataFrame, period: str) -> DataFrame:
    """Drop undated purchases and add the first day of the ``week``, ``month`` or ``quarter``."""
    dated = purchases.where(col("invoice_ts").isNotNull())
    return dated.withColumn(period, trunc(col("invoice_ts").cast("date"), period))


def monthly_top_products(purchases: DataFrame, num_products: int) -> DataFrame:
    """Rank each month's top products and add each product's rank in the previous month.

    The previous rank is computed by counting the products ranked at or above it, which avoids
    sorting any month's full ranking.
    """
    monthly = checkpoint(popularity(with_period_start(purchases, "month"), ["month"]))
    previous_month = monthly.select(
        add_months("month", 1).alias("month"),
        col("product_id").alias("rival"),
        col("popularity").alias("rival_buyers"),
    )
    previous_counts = previous_month.withColumnsRenamed(
        {"rival": "product_id", "rival_buyers": "own_buyers"}
    )
    top_ranked = top_products(monthly, num_products, ["month"]).join(
        previous_counts, ["month", "product_id"], "left"
    )
    top_ranked = prepare_lookup_table(top_ranked)
    columns = ["month", "place", "product_id", "popularity"]
    rival_buyers = col("rival_buyers")
    own_buyers = col("own_buyers")
    ranks_at_or_above = (rival_buyers > own_buyers) | (
        (rival_buyers == own_buyers) & (col("rival") <= col("product_id"))
    )
    previously_ranked = (
        previous_month.join(top_ranked, "month")
        .where(ranks_at_or_above)
        .groupBy(*columns)
    )
    newly_ranked = top_ranked.where(own_buyers.isNull()).select(*columns)
    return previously_ranked.agg(count("*").alias("previous_place")).unionByName(
        newly_ranked, allowMissingColumns=True
    )


def popularity_growth(purchases: DataFrame) -> DataFrame:
    """Count each product's first-time buyers and cumulative buyers per month."""
    cumulative_window = Window.partitionBy("product_id").orderBy("month")
    return (
        with_period_start(purchases, "month")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("month").alias("month"))
        .groupBy("product_id", "month")
        .agg(count("*").alias("new_buyers"))
        .withColumn("popularity", F.sum("new_buyers").over(cumulative_window))
    )


def rolling_popularity(purchases: DataFrame, weeks: int) -> DataFrame:
    """Count each product's buyers in every week with a purchase, and in the last ``weeks`` weeks.

    A purchase counts until it leaves the rolling window or the customer buys the product again.
    These intervals never overlap, so a plain count equals the distinct customer count.
    """
    require_at_least(1, weeks=weeks)
    next_purchase_week = lead("week").over(
        Window.partitionBy(*PAIR_COLUMNS).orderBy("week")
    )
    active_days = least(datediff(next_purchase_week, "week"), lit(7 * weeks))
    return (
        distinct_pairs(with_period_start(purchases, "week"), ["week"])
        .withColumn("days", active_days)
        .withColumn("age", explode(sequence(lit(0), col("days") - 7, lit(7))))
        .groupBy("product_id", date_add("week", "age").alias("week"))
        .agg(
            count_if(col("age") == 0).alias("week_popularity"),
            count("*").alias("window_popularity"),
        )
        .where(col("week_popularity") > 0)
    )


def net_popularity(transactions: DataFrame) -> DataFrame:
    """Count each product's buyers, and those with a positive net quantity after returns."""
    return (
        transactions.dropna(subset=[*PAIR_COLUMNS, "quantity"])
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("quantity").alias("largest"), F.sum("quantity").alias("net"))
        .where(col("largest") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("popularity"),
            count_if(col("net") > 0).alias("net_popularity"),
        )
    )
