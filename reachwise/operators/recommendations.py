"""Popularity-based recommendations: a market's best sellers that a customer has not bought yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    desc,
    explode,
    floor,
    getbit,
    lit,
    sequence,
)

from reachwise.errors import require_at_least
from reachwise.frames import prepare_lookup_table
from reachwise.operators.popularity import PAIR_COLUMNS, distinct_pairs
from reachwise.operators.ranking import top_n_per_group, number_rows
from reachwise.scratch import stage
from reachwise.settings import get_limits, task_count

_WORD_BITS = 64


def recommend_popular(purchases: DataFrame, count: int, by: str) -> DataFrame:
    """Recommend to each customer the ``count`` most popular unpurchased products of their groups.

    A purchase in any group excludes the product, even in the null group, which gets no
    recommendations. Available ranks are read from a bitmap of the purchased ones, sized to the
    deepest rank a customer can need, so no customer is ever joined with a whole ranking.

    Returns:
        The group, ``customer_id``, ``place`` (1-based), ``product_id`` and its ``popularity``.
    """
    require_at_least(1, count=count)
    spark = purchases.sparkSession
    customer_keys = [by, "customer_id"]
    # Stored pairs are so compact that a partition sized by bytes would hold too many rows.
    # The same applies to the tasks that read the purchases, so deduplicate after the shuffle.
    num_partitions = max(
        task_count(spark), 2 * purchases.count() // get_limits(spark).task_rows
    )
    pairs = stage(
        distinct_pairs(purchases.repartition(num_partitions, *PAIR_COLUMNS), [by]),
        "pairs",
    )
    group_pairs = pairs.where(col(by).isNotNull())
    purchase_history = distinct_pairs(pairs.repartition(num_partitions, *PAIR_COLUMNS))
    popularity_df = group_pairs.groupBy(by, "product_id").agg(
        F.count("*").alias("popularity")
    )
    ranked = number_rows(popularity_df, [desc("popularity"), "product_id"], [by])
    rank_lookup = prepare_lookup_table(
        ranked.withColumnRenamed("place", "rank"), hashed=True
    )

    # A recommended product's rank is at most ``count`` plus the customer's number of purchases.
    depths = pairs.groupBy("customer_id").agg((F.count("*") + count).alias("depth"))
    customers = prepare_lookup_table(
        group_pairs.select(*customer_keys).distinct().join(depths, "customer_id"),
        hashed=True,
    )
    purchased_ranks = (
        purchase_history.join(customers, "customer_id")
        .join(rank_lookup, [by, "product_id"])
        .where(col("rank") <= col("depth"))
    )
    available_ranks = _find_available_ranks(
        customers, purchased_ranks, customer_keys, count, num_partitions
    )
    recommendations = top_n_per_group(
        available_ranks, count, "rank", by=customer_keys
    ).join(rank_lookup, [by, "rank"])
    return recommendations.select(*customer_keys, "place", "product_id", "popularity")


def _find_available_ranks(
    customers: DataFrame,
    purchased_ranks: DataFrame,
    customer_keys: Sequence[str],
    count: int,
    num_partitions: int,
) -> DataFrame:
    """Mark each customer's purchased ranks in a bitmap; return each word's first unset ranks."""
    index, bits = col("rank") - 1, col("bits")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (index % _WORD_BITS).cast("int")
    )
    bitmasks = purchased_ranks.select(
        *customer_keys, floor(index / _WORD_BITS).alias("word"), bitmask.alias("bits")
    )
    word_indices = sequence(lit(0), floor((col("depth") - 1) / _WORD_BITS))
    unset_bits = F.filter(
        lit(list(range(_WORD_BITS))), lambda bit: getbit(bits, bit) == 0
    )
    return (
        bitmasks.union(customers.select(*customer_keys, explode(word_indices), lit(0)))
        .repartition(num_partitions, *customer_keys, "word")
        .groupBy(*customer_keys, "word")
        .agg(bit_or(bits).alias("bits"))
        .withColumn("bit", explode(F.slice(unset_bits, 1, min(count, _WORD_BITS))))
        .select(
            *customer_keys, (col("word") * _WORD_BITS + col("bit") + 1).alias("rank")
        )
    )
