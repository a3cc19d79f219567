"""Test URL parsing, allow/block lists and rule mining. All URLs here are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from reachwise.llm import queries
from reachwise.llm.url_filter import filter_urls, tokenize_url
from reachwise.llm.url_rules import RULES_SCHEMA, mine_rules
from tests.llm.support import sort_null_safe, table, collect_sorted_tuples


def generate_labelled_urls(seed, count):
    """Yield (url, unwanted) pairs, flagging URLs with "casino" or with both "free" and "pills"."""
    rng = random.Random(seed)
    for _ in range(count):
        site = rng.choice(["casino", "free", "news", "wiki", "shop"])
        topic = rng.choice(["pills", "books", "sport"])
        url = f"https://{site}.site{rng.randrange(10**6)}.test/{topic}/{rng.randrange(10**6)}"
        yield url, site == "casino" or (site, topic) == ("free", "pills")


def make_examples_df(spark, rows):
    labelled = table(spark, "url string, unwanted boolean", rows)
    return labelled.withColumn("tokens", tokenize_url(col("url")))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?x/y", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://m.example.com/de/#://org/fr/",
            "m.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
        (
            "http://a.org/" + "x/" * 100_000,
            "a.org",
            "/" + "x/" * 100_000,
            None,
            "allow",
        ),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/", "http://")
        ],
    ]
    pages = table(spark, "url string", [case[:1] for case in cases])
    verdicts = filter_urls(
        pages, table(spark, RULES_SCHEMA, [], False), queries.SITE_RULES
    )
    assert collect_sorted_tuples(
        verdicts, "url", "host", "path", "rule", "verdict"
    ) == sort_null_safe(cases)


def test_mined_rules_classify_held_out_urls(spark, any_plan):
    edge_cases = [(None, True), ("", False), ("https://news.test/", None)]
    rules = mine_rules(
        make_examples_df(spark, [*generate_labelled_urls(0, 600), *edge_cases])
    )
    itemsets = {frozenset(row.tokens) for row in rules.collect()}
    assert itemsets == {
        frozenset(["host:casino"]),
        frozenset(["host:free", "path:pills"]),
    }
    holdout = list(generate_labelled_urls(1, 200)) * 2
    verdicts = filter_urls(make_examples_df(spark, holdout), rules)
    assert collect_sorted_tuples(
        verdicts, "url", col("verdict") == "block"
    ) == sort_null_safe(holdout)


@pytest.mark.parametrize("basket_tokens", [10, 3])
def test_mines_minimal_rules_meeting_support_and_confidence(spark, basket_tokens):
    rng = random.Random(2)
    baskets = [frozenset(rng.sample("abcdefg", rng.randint(2, 5))) for _ in range(300)]
    rows = [(basket, rng.random() < len(basket & {*"abc"}) / 3) for basket in baskets]
    candidates = {}
    for tokens in (
        frozenset(c) for size in range(1, 8) for c in combinations("abcdefg", size)
    ):
        labels = [unwanted for basket, unwanted in rows if tokens <= basket]
        if sum(labels) >= 12 and sum(labels) / len(labels) >= 0.7:
            candidates[tokens] = sum(labels), sum(labels) / len(labels)
    minimal = {
        tokens: candidates[tokens]
        for tokens in candidates
        if not any(t < tokens for t in candidates)
    }
    token_rows = [(sorted(basket), unwanted) for basket, unwanted in rows]
    labelled = table(spark, "tokens array<string>, unwanted boolean", token_rows)
    rules = mine_rules(
        labelled, 0.04, min_confidence=0.7, basket_tokens=basket_tokens
    ).collect()
    assert (
        {frozenset(row.tokens): (row.support, row.confidence) for row in rules}
        == minimal
        != {}
    )


@pytest.mark.parametrize("length, basket_tokens", [(4, 10), (5, 4)])
def test_mines_rules_with_many_tokens(spark, length, basket_tokens):
    """Only URLs containing every word are blocked, for both regular and oversized baskets."""
    words = [f"w{i}" for i in range(length)]
    paths = [words, *combinations(words, length - 1)]
    rows = [
        ("https://site.test/" + "/".join(path), len(path) == length) for path in paths
    ] * 6
    labelled = make_examples_df(spark, rows)
    rules = mine_rules(labelled, basket_tokens=basket_tokens)
    assert collect_sorted_tuples(rules) == [
        ([f"path:{word}" for word in words], 6, 1.0)
    ]
    verdicts = filter_urls(labelled, rules)
    assert collect_sorted_tuples(
        verdicts, "url", col("verdict") == "block"
    ) == sort_null_safe(rows)


def test_frequent_url_with_many_tokens_is_mined_and_blocked(spark):
    spam_url = "https://spam.test/?" + "&".join(f"p{i}" for i in range(80))
    labelled = make_examples_df(
        spark, [(spam_url, True)] * 100 + [("https://news.test/", False)] * 200
    )
    verdicts = filter_urls(labelled, mine_rules(labelled))
    assert set(collect_sorted_tuples(verdicts, "unwanted", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


@pytest.mark.parametrize("rows", [[], [("https://news.test/", False)] * 9])
def test_mines_no_rules_without_unwanted_examples(spark, rows):
    rules = mine_rules(make_examples_df(spark, rows))
    assert rules.count() == 0
    assert filter_urls(make_examples_df(spark, rows), rules).count() == len(rows)


def test_sample_page_verdicts_match_site_rules(spark, sample):
    verdicts = queries.url_verdicts(spark, sample.folder)
    assert verdicts.count() == queries.table(spark, sample.folder, "pages").count()
    expected = {(rule.host + rule.path, rule.verdict) for rule in queries.SITE_RULES}
    assert (
        set(
            collect_sorted_tuples(verdicts.where("rule IS NOT NULL"), "rule", "verdict")
        )
        == expected
    )
