"""Product affinity: basket co-occurrence, buyer overlap and customer coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    every,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from reachwise.errors import require_at_least
from reachwise.frames import (
    create_local_dataframe,
    prepare_lookup_table,
    bloom_prefilter,
)
from reachwise.operators.popularity import distinct_pairs, popularity, top_products
from reachwise.operators.ranking import top_n_per_group
from reachwise.points import as_coords
from reachwise.scratch import checkpoint, stage
from reachwise.settings import get_limits, task_count

BASKET = ["customer_id", "transaction_id"]
PRODUCT_PAIR = ["product_a", "product_b"]

# Over-fetch best sellers to fill each ranking, as not all share buyers with every top product.
_BEST_SELLERS_PER_PLACE = 3


def basket_pair_popularity(
    purchases: DataFrame, min_customers: int, block_size: int = 1024
) -> DataFrame:
    """Count customers and baskets per product pair bought together by at least ``min_customers``.

    Baskets of all sizes are included. Those with at most ``block_size`` lines are collected into an
    array and exploded into pairs. Larger ones are never collected into one row; see
    :func:`_add_large_baskets`. A basket has far more pairs than lines, so tasks are sized by pair
    count rather than input bytes.
    """
    require_at_least(1, min_customers=min_customers, block_size=block_size)
    items = purchases.where(col("transaction_id").isNotNull()).select(
        *BASKET, "product_id"
    )
    basket_sizes = items.groupBy(*BASKET).agg(F.count("*").alias("lines"))
    is_large = col("lines") > block_size
    lines_and_pairs = when(~is_large, expr("lines * (lines + 1) div 2"))
    num_baskets, num_large, num_rows = basket_sizes.agg(
        F.count("*"), count_if(is_large), zeroifnull(F.sum(lines_and_pairs))
    ).first()
    if num_large == 0:
        basket_pairs = _pairs_in_small_baskets(items, num_rows)
    else:
        large_baskets = prepare_lookup_table(basket_sizes.where(is_large))
        basket_pairs, num_added = _add_large_baskets(
            _pairs_in_small_baskets(
                items.join(large_baskets, BASKET, "left_anti"), num_rows
            ),
            checkpoint(items.join(large_baskets, BASKET).distinct()),
            min_customers,
            block_size,
        )
        num_rows += num_added

    spark = purchases.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An aggregation task holds its pairs twice: once by customer and once with their totals.
    num_tasks = max(_num_tasks_for_rows(spark, 2 * num_rows), shuffle_partitions)
    skew_threshold = max(num_rows // num_tasks, get_limits(spark).block_rows)
    hot_products = (
        _find_hot_products(items, skew_threshold)
        if num_baskets > skew_threshold
        else []
    )
    return _count_pairs(basket_pairs, min_customers, hot_products, num_tasks)


def _num_tasks_for_rows(spark: SparkSession, num_rows: int) -> int:
    return max(task_count(spark), -(-num_rows // get_limits(spark).task_rows))


def _find_hot_products(items: DataFrame, skew_threshold: int) -> list[str]:
    """Return the most frequent products with more than ``skew_threshold`` lines.

    Their pairs are potential hot keys that could overload a task.
    """
    frequent = items.groupBy("product_id").count().where(col("count") > skew_threshold)
    most_frequent = frequent.orderBy(desc("count")).take(
        get_limits(items.sparkSession).top_rows
    )
    return [row.product_id for row in most_frequent]


def _count_pairs(
    basket_pairs: DataFrame, min_customers: int, hot_products: list[str], num_tasks: int
) -> DataFrame:
    """Count each pair's customers and baskets, keeping pairs with at least ``min_customers``.

    Pairs rarely repeat within a map task, so they are shuffled once, before any aggregation. Pairs
    of two ``hot_products`` are salted by customer, so their partial distinct counts can be summed.
    """
    num_customers = count_distinct("customer_id")
    num_baskets = F.count("*")
    counts = [num_customers.alias("popularity"), num_baskets.alias("num_baskets")]
    is_popular = col("popularity") >= min_customers

    def count_by(pairs: DataFrame, *keys: str) -> DataFrame:
        return pairs.repartition(num_tasks, *keys).groupBy(*keys).agg(*counts)

    if not hot_products:
        return count_by(basket_pairs, *PRODUCT_PAIR).where(is_popular)
    is_hot_pair = col("product_a").isin(hot_products) & col("product_b").isin(
        hot_products
    )
    salt = when(is_hot_pair, pmod(xxhash64("customer_id"), num_tasks)).otherwise(0)
    return (
        count_by(basket_pairs.withColumn("part", salt), *PRODUCT_PAIR, "part")
        .where(is_popular | is_hot_pair)
        .groupBy(*PRODUCT_PAIR)
        .agg(*(F.sum(name).alias(name) for name in ("popularity", "num_baskets")))
        .where(is_popular)
    )


def _pairs_in_small_baskets(items: DataFrame, num_rows: int) -> DataFrame:
    """Return one row per basket and product pair. ``num_rows`` is an upper bound on the count."""
    items = items.repartition(
        _num_tasks_for_rows(items.sparkSession, num_rows), *BASKET
    )
    products = sort_array(collect_set("product_id"))
    baskets = items.groupBy(*BASKET).agg(products.alias("products"))
    preceding_products = F.slice("products", lit(1), col("position"))
    return baskets.select(
        "customer_id", "products", posexplode("products").alias("position", "product_b")
    ).select(explode(preceding_products).alias("product_a"), "product_b", "customer_id")


def _add_large_baskets(
    small_basket_pairs: DataFrame, items: DataFrame, min_customers: int, block_size: int
) -> tuple[DataFrame, int]:
    """Add the pairs from large baskets, pruning only those that cannot reach ``min_customers``.

    A pair bought by ``min_customers`` customers still appears when all but one of them are ignored.
    So for each product, the ``min_customers - 1`` customers with the highest pairing cost are
    excluded from candidate generation, and their baskets are only checked for existing candidate
    pairs. The remaining baskets are paired block by block, across tasks.

    Returns:
        All pairs, and the estimated number of candidate pairs generated from large baskets.
    """
    items_a = items.withColumnRenamed("product_id", "product_a")
    items_b = items.withColumnRenamed("product_id", "product_b")
    buyer_keys = ["product_a", "customer_id"]
    costs = items_a.groupBy(*buyer_keys).agg(F.sum("lines").alias("cost"))
    heavy_buyers = top_n_per_group(
        costs, min_customers - 1, "customer_id", "cost", by=["product_a"]
    )
    candidate_items = items_a.join(heavy_buyers, buyer_keys, "left_anti")
    num_pairs = (candidate_items.agg(F.sum("lines")).first()[0] or 0) // 2

    num_blocks = ceil(col("lines") / block_size)
    block_id = pmod(xxhash64("product_id"), num_blocks).alias("block")
    blocks = items.groupBy(*BASKET, block_id).agg(
        collect_list("product_id").alias("products")
    )
    large_basket_pairs = (
        candidate_items.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .repartition(
            _num_tasks_for_rows(items.sparkSession, num_pairs), *BASKET, "block"
        )
        .join(blocks, [*BASKET, "block"])
        .select("product_a", explode("products").alias("product_b"), "customer_id")
        .where(col("product_a") < col("product_b"))
    )
    candidate_pairs = small_basket_pairs.unionByName(large_basket_pairs)
    matched_pairs = (
        candidate_pairs.select(*PRODUCT_PAIR)
        .distinct()
        .join(items_a.join(heavy_buyers, buyer_keys, "left_semi"), "product_a")
        .join(items_b, [*BASKET, "product_b"], "left_semi")
    )
    return (
        candidate_pairs.unionByName(matched_pairs.select(*candidate_pairs.columns)),
        num_pairs,
    )


def top_product_overlap(
    purchases: DataFrame, num_products: int, num_others: int
) -> DataFrame:
    """For each top product, rank the other products by the Jaccard similarity of their buyers.

    A product's similarity to a top product is at most the ratio of their popularities. Best sellers
    are therefore compared first, followed by every product with enough buyers to displace one of
    them. The result is the same as comparing all products.
    """
    require_at_least(0, num_products=num_products)
    limits = get_limits(purchases.sparkSession)
    buyer_counts = stage(popularity(purchases), "popular")
    num_best_sellers = _BEST_SELLERS_PER_PLACE * max(num_products, num_others)
    best_sellers = checkpoint(
        top_products(buyer_counts, num_best_sellers).drop("place")
    )
    target_products = top_products(best_sellers, num_products).drop("place")
    if num_products <= limits.broadcast_rows:
        target_products = broadcast(target_products)
    pairs = stage(
        distinct_pairs(bloom_prefilter(purchases, best_sellers, ["product_id"])),
        "pairs",
    )
    buyers = pairs.join(target_products, "product_id")

    def rank_overlaps(overlaps: DataFrame) -> DataFrame:
        return top_n_per_group(
            overlaps, num_others, "other_product_id", "jaccard", ["product_id"]
        )

    ranked = checkpoint(
        rank_overlaps(_compute_buyer_overlaps(buyers, pairs, best_sellers))
    )
    is_candidate = col("popularity") >= _min_buyers_to_rank(
        ranked, num_products, num_others
    )
    candidates = buyer_counts.where(is_candidate).join(
        best_sellers, "product_id", "left_anti"
    )
    if not candidates.isEmpty():
        candidate_lines = bloom_prefilter(purchases, candidates, ["product_id"])
        # When top products have few buyers, few products can be pruned, but most customers can.
        if buyers.count() <= limits.block_rows:
            candidate_lines = bloom_prefilter(candidate_lines, buyers, ["customer_id"])
        extra_overlaps = _compute_buyer_overlaps(
            buyers, distinct_pairs(candidate_lines), candidates
        )
        ranked = rank_overlaps(ranked.drop("place").unionByName(extra_overlaps))
    return ranked.select(
        "product_id", "place", "other_product_id", "shared_buyers", "jaccard"
    )


def _compute_buyer_overlaps(
    buyers: DataFrame, pairs: DataFrame, others: DataFrame
) -> DataFrame:
    """Compute the Jaccard similarity between the top products' ``buyers`` and those of ``others``.

    ``pairs`` must contain every buyer of ``others``. Each product-customer pair joins to at most
    one row per top product.
    """
    renames = {"product_id": "other_product_id", "popularity": "other_popularity"}
    union_size = col("popularity") + col("other_popularity") - col("shared_buyers")
    return (
        buyers.join(pairs.withColumnsRenamed(renames), "customer_id")
        .where(col("product_id") != col("other_product_id"))
        .groupBy("product_id", "popularity", "other_product_id")
        .agg(F.count("*").alias("shared_buyers"))
        .join(others.withColumnsRenamed(renames), "other_product_id")
        .withColumn("jaccard", col("shared_buyers") / union_size)
    )


def _min_buyers_to_rank(ranked: DataFrame, num_products: int, num_others: int) -> int:
    """Return a lower bound on the popularity needed to tie for last place in any ranking."""
    min_buyers = floor(col("jaccard") * col("popularity"))
    last_places = ranked.where(col("place") == num_others)
    num_complete, threshold = last_places.agg(
        F.count("*"), zeroifnull(F.min(min_buyers))
    ).first()
    return threshold if num_complete == num_products else 0


def customer_points(purchases: DataFrame) -> DataFrame:
    """Map each customer to a point: square roots of their distinct product and transaction counts.

    The square root keeps a few wholesale buyers from dominating the scale of both axes.
    """
    features = [sqrt(count_distinct(name)) for name in ("product_id", "transaction_id")]
    customers = purchases.groupBy(col("customer_id").alias("point_id"))
    return customers.agg(as_coords(array(*features), len(features)))


def greedy_max_coverage(purchases: DataFrame, count: int) -> DataFrame:
    """Greedily select up to ``count`` products, each adding the most uncovered customers.

    The product-customer pairs are staged once. Each iteration subtracts the newly covered customers
    from the marginal gains of the products they bought, so only a per-product table is rewritten.
    """
    require_at_least(0, count=count)
    pairs = stage(distinct_pairs(purchases), "pairs")
    product = col("product_id")
    deltas = pairs.select(product, lit(1).alias("new_buyers"))
    selected = []
    num_covered = 0
    for rank in range(1, count + 1):
        totals = deltas.groupBy(product).agg(F.sum("new_buyers").alias("new_buyers"))
        gains = checkpoint(totals.where(col("new_buyers") > 0))
        best = gains.orderBy(desc("new_buyers"), product).first()
        if best is None:
            break
        num_covered += best.new_buyers
        selected.append({"place": rank, **best.asDict(), "reached_buyers": num_covered})
        buyers = (
            pairs.where(product.isin([row["product_id"] for row in selected]))
            .groupBy("customer_id")
            .agg(every(product == best.product_id).alias("is_new"))
            .where("is_new")
        )
        if best.new_buyers <= get_limits(purchases.sparkSession).broadcast_rows:
            buyers = broadcast(buyers)
        deltas = gains.union(
            pairs.join(buyers, "customer_id", "semi").select(product, lit(-1))
        )
    schema = "place int, product_id string, new_buyers bigint, reached_buyers bigint"
    return create_local_dataframe(purchases.sparkSession, selected, schema)
