"""Association rules that predict unwanted URLs from combinations of their tokens."""

import math
from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    array_remove,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reachwise.errors import InputError, require_at_least
from reachwise.frames import create_local_dataframe, prepare_lookup_table, union_all
from reachwise.scratch import stage

RULES_SCHEMA = "tokens array<string>, support bigint, confidence double"

# Sentinel item for the label. Every token contains a colon, so none can collide with it.
_UNWANTED = "unwanted"


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.8,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine sets of ``tokens`` that predict an unwanted URL, with their support and confidence.

    Args:
        examples: One row per labelled URL, with distinct ``tokens`` and a boolean ``unwanted``.
        min_support: Minimum fraction of all examples that contain the tokens and are unwanted.
        min_count: Minimum support as an absolute count, which matters for small datasets.
        min_confidence: Minimum fraction of the examples containing the tokens that are unwanted.
        basket_tokens: Maximum number of frequent tokens in an FP-growth basket. FP-growth
            enumerates every subset of a frequent basket, so larger baskets are mined level-wise.
            All itemsets are counted over all examples, so this does not affect the result.

    Rules may have any length, and supersets of another rule are pruned. If several tokens occur in
    exactly the same examples, only the first in sort order is used. Each rule's tokens are sorted
    by ascending frequency.
    """
    require_at_least(1, min_count=min_count, basket_tokens=basket_tokens)
    if not (0 < min_support <= 1 and 0 < min_confidence <= 1):
        raise InputError("min_support and min_confidence must be in (0, 1]")
    indexed = examples.select(
        "tokens", "unwanted", monotonically_increasing_id().alias("row")
    )
    examples = stage(indexed.dropna(), "url-examples")
    num_examples = examples.count()
    min_support_count = max(min_count, math.ceil(min_support * num_examples))
    if num_examples < min_support_count:
        return create_local_dataframe(examples.sparkSession, [], RULES_SCHEMA)

    token_rows = examples.select("row", "unwanted", explode("tokens").alias("token"))
    frequent = prepare_lookup_table(_frequent_tokens(token_rows, min_support_count))
    sorted_tokens = sort_array(collect_list(struct("seen", "token")))["token"].alias(
        "tokens"
    )
    baskets = (
        token_rows.join(frequent, "token").groupBy("row", "unwanted").agg(sorted_tokens)
    )
    baskets = stage(baskets, "url-baskets")
    is_small = size("tokens") <= basket_tokens
    candidates = (
        _run_fp_growth(baskets.where(is_small), min_support_count, min_confidence)
        .select("items", explode("items").alias("token"))
        .join(frequent, "token")
        .groupBy("items")
        .agg(sorted_tokens)
        .drop("items")
    )
    basket_counts = baskets.groupBy("tokens", "unwanted").count()
    oversized = baskets.where(~is_small & col("unwanted")).select("tokens").distinct()
    levels = _mine_levelwise(
        oversized, basket_counts, min_support_count, min_confidence
    )
    scored = union_all(
        [_with_rule_metrics(candidates, basket_counts, min_support_count), *levels]
    ).drop("wanted")
    rules = stage(
        scored.where(col("confidence") >= min_confidence).distinct(), "url-rules"
    )
    redundant = matching_rules(rules, rules).where(size("rule.tokens") < size("tokens"))
    return rules.join(redundant.select("tokens"), "tokens", "anti")


def matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's ``tokens``.

    An inverted index keys each rule by its first (rarest) token only, so a row is checked against
    few rules, and against each at most once.
    """
    index = rules.select(get("tokens", 0).alias("token"), struct("*").alias("rule"))
    joined = df.withColumn("token", explode("tokens")).join(
        prepare_lookup_table(index), "token"
    )
    return joined.where(size(array_except("rule.tokens", "tokens")) == 0).drop("token")


def _frequent_tokens(token_rows: DataFrame, min_support_count: int) -> DataFrame:
    """Return each ``token`` that meets the minimum support, with its example count as ``seen``."""
    metrics = count("*").alias("seen"), bit_xor(xxhash64("row")).alias("rows_digest")
    tokens = token_rows.groupBy("token").agg(
        count_if("unwanted").alias("support"), *metrics
    )
    equivalent_tokens = tokens.where(col("support") >= min_support_count).groupBy(
        "seen", "rows_digest"
    )
    return equivalent_tokens.agg(F.min("token").alias("token")).drop("rows_digest")


def _run_fp_growth(
    baskets: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Return the antecedent ``items`` of the FP-growth rules that predict the unwanted label."""
    label = when(col("unwanted"), lit([_UNWANTED])).otherwise(array())
    min_support = (min_support_count - 0.5) / max(baskets.count(), min_support_count)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select(concat("tokens", label).alias("items"))
    )
    rules = model.associationRules.where(col("consequent")[0] == _UNWANTED)
    return rules.select(col("antecedent").alias("items"))


def _with_rule_metrics(
    candidates: DataFrame, basket_counts: DataFrame, min_support_count: int
) -> DataFrame:
    """Add ``support``, ``confidence`` and the ``wanted`` example count; drop infrequent rules."""
    support = F.sum(when(col("unwanted"), col("count")))
    num_matches = F.sum("count")
    metrics = {
        "support": support,
        "confidence": support / num_matches,
        "wanted": num_matches - support,
    }
    return (
        matching_rules(basket_counts, candidates)
        .groupBy("rule")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .where(col("support") >= min_support_count)
        .select("rule.*", *metrics)
    )


def _mine_levelwise(
    baskets: DataFrame,
    basket_counts: DataFrame,
    min_support_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield the baskets' itemsets with metrics, level by level, including all minimal rules.

    An itemset is extended while it is frequent, is below ``min_confidence``, and each of its tokens
    excludes at least one wanted example. Dropping a token that excludes none gives a shorter rule
    with no loss of confidence.
    """
    tokens = baskets.select(explode("tokens").alias("token")).distinct()
    candidates = tokens.select(
        array("token").alias("tokens"), lit(2**63 - 1).alias("to_beat")
    )
    while not candidates.isEmpty():
        level = stage(
            _with_rule_metrics(candidates, basket_counts, min_support_count),
            "url-level",
        )
        yield level.drop("to_beat")
        can_extend = (col("confidence") < min_confidence) & (
            col("wanted") < col("to_beat")
        )
        candidates = stage(
            _extend_candidates(level.where(can_extend), baskets), "url-candidates"
        )


def _extend_candidates(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the baskets' sets of k + 1 ``tokens`` whose k-subsets are all in ``itemsets``.

    ``to_beat`` is the minimum ``wanted`` count over those subsets.
    """
    last_position = array_position("tokens", element_at("rule.tokens", -1))
    remaining_tokens = F.slice("tokens", last_position.cast("int") + 1, size("tokens"))
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    return (
        matching_rules(baskets, itemsets.select("tokens"))
        .select("rule.tokens", explode(remaining_tokens).alias("token"))
        .select(array_append("tokens", col("token")).alias("tokens"))
        .distinct()
        .withColumn("part", explode(subsets))
        .join(itemsets.select(col("tokens").alias("part"), "wanted"), "part")
        .groupBy("tokens")
        .agg(count("*").alias("parts"), F.min("wanted").alias("to_beat"))
        .where(col("parts") == size("tokens"))
        .drop("parts")
    )
