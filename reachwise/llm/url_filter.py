"""Allow or block URLs using site rules, falling back to mined rules when none match."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from reachwise.frames import prepare_lookup_table
from reachwise.llm.expressions import unused_column_name
from reachwise.llm.url_rules import matching_rules

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the host, between the first ``://`` and ``/``, ``?`` or ``#``, ASCII lower-cased."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL's host, path and query, such as ``host:casino``."""

    def tokenize_part(group: int, label: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{label}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    The longest matching site rule takes precedence. Otherwise a URL is blocked if it matches any of
    ``mined_rules`` (from ``url_rules.mine_rules`` on :func:`tokenize_url` output), and allowed if
    not. A null URL or one without ``://`` has an empty host and path, and is allowed. Site rules
    are inlined in the query plan, which suits a manually maintained list; the mined rules may be a
    table of any size.

    Returns:
        All rows, including duplicates, with these columns added or replaced: ``host``, ``path``,
        ``rule`` (the site rule's host and path, or null), ``verdict``, and ``mined_rule`` (the
        highest-confidence match, or null).
    """
    url = col("url")
    join_key = unused_column_name(pages, "_url")
    best_rule_col = unused_column_name(pages, "_best")
    best_rule = F.max(struct("rule.confidence", "rule.support", "rule.tokens"))
    matched = (
        matching_rules(
            pages.select(url, tokenize_url(url).alias("tokens")), mined_rules
        )
        .groupBy(url.alias(join_key))
        .agg(best_rule.alias(best_rule_col))
    )
    site_rule = _longest_matching_site_rule(col("host"), col("path"), site_rules)
    mined_verdict = when(col(best_rule_col).isNotNull(), BLOCK).otherwise(ALLOW)
    return (
        pages.join(prepare_lookup_table(matched), url == col(join_key), "left")
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumns(
            {
                "rule": site_rule.rule,
                "verdict": coalesce(site_rule.verdict, mined_verdict),
            }
        )
        .withColumn("mined_rule", col(best_rule_col))
        .drop(join_key, best_rule_col)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _longest_matching_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    def match_rule(site_rule: SiteRule) -> Column:
        host_matches = (host == site_rule.host) | host.endswith(f".{site_rule.host}")
        rule = lit(site_rule.host + site_rule.path)
        verdict = lit(site_rule.verdict)
        rule_struct = struct(rule.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & path.startswith(site_rule.path), rule_struct)

    longest_first = sorted(
        site_rules, key=lambda site_rule: -len(site_rule.host + site_rule.path)
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)
