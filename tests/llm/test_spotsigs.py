"""Tests for SpotSigs fingerprinting and matching against a word-tuple reference implementation."""

import string
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from reachwise.llm.spotsigs import (
    SpotSigsConfig,
    length_partition,
    jaccard_similarity,
    group_similar_documents,
)
from tests.llm import support
from tests.llm.support import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    replace_random_words,
)


def extract_spot_signatures(text, config=SpotSigsConfig()):
    words = [word.decode() for word in (text or "").encode().split()]
    words = [word.strip(string.punctuation).lower() or word for word in words]
    has_anchor = not config.anchors.isdisjoint(words)
    stop_words = config.anchors | config.skipped
    run_lengths = [
        len(list(run)) for _, run in groupby(words, config.anchors.__contains__)
    ]
    in_long_run = [
        length > config.max_gap for length in run_lengths for _ in range(length)
    ]
    signatures = set()
    lookahead = []
    step = config.spot_distance
    for index, word in reversed(list(enumerate(words))):
        if index == 0 or word in config.anchors or not has_anchor or in_long_run[index]:
            signatures.add((word, *lookahead[step - 1 :: step]))
        if word not in stop_words:
            lookahead = [word, *lookahead][: step * config.chain_words]
    return signatures


def test_reference_extracts_expected_signatures():
    assert extract_spot_signatures(
        "Menu: The cat of a king sat on red mats.", SpotSigsConfig(chain_words=2)
    ) == {
        ("menu", "cat", "king"),
        ("the", "cat", "king"),
        ("a", "king", "sat"),
    }


@pytest.mark.parametrize(
    "spots", [SpotSigsConfig(), SpotSigsConfig(chain_words=2, spot_distance=2)]
)
@pytest.mark.parametrize("at_least", [0.0, 0.5])
def test_jaccard_similarity_matches_reference(spark, spots, at_least):
    base_text = generate_text("base", 200)
    pairs = [(base_text, replace_random_words(base_text, n, 5 * n)) for n in range(20)]
    pairs += [
        (base_text, base_text[:200]),
        (base_text, base_text.upper()),
        ("x y z w", "x y z w v"),
        ("the", "the a"),
    ]
    item_lists = [
        " ".join(f"item{n}" for n in range(spots.max_gap + extra)) for extra in (0, 1)
    ]
    pairs += [(f"{items} the {items}", f"a {items} is x") for items in item_lists]
    pairs += [
        (text, other_text)
        for _, text in make_edge_case_rows()
        for other_text in (text, base_text)
    ]
    left_col, right_col = (spots.fingerprint(col(name)) for name in ("first", "second"))
    pairs_df = support.table(spark, "first string, second string", pairs)
    actual = pairs_df.select(
        F.size(left_col), jaccard_similarity(left_col, right_col, at_least)
    ).collect()
    for (size, similarity), texts in zip(actual, pairs, strict=True):
        left_sigs, right_sigs = (extract_spot_signatures(text, spots) for text in texts)
        jaccard = (
            len(left_sigs & right_sigs) / len(left_sigs | right_sigs)
            if left_sigs | right_sigs
            else 1.0
        )
        assert (size, similarity) == (
            len(left_sigs),
            jaccard if jaccard >= at_least else 0.0,
        )


def test_fingerprint_is_robust_to_navigation_boilerplate():
    article = generate_text("article", 300)
    article_sigs = extract_spot_signatures(article)
    page_sigs = extract_spot_signatures(
        f"Home | News | Login\n{article}\nContact | Imprint"
    )
    assert len(article_sigs & page_sigs) / len(article_sigs | page_sigs) > 0.85


@pytest.mark.parametrize(
    "layout", ["the {} {}", "{} the {}", "{} {} the", "This is a list\n{} {}"]
)
def test_fingerprint_covers_long_list_with_isolated_anchor(spark, layout):
    # The synthetic lists differ only in their second halves.
    prefix, *suffixes = (
        " ".join(f"{name}{n}" for n in range(100)) for name in ("p", "q", "r")
    )
    pair = [layout.format(prefix, f"one two three {suffix}") for suffix in suffixes]
    left_col, right_col = (
        SpotSigsConfig().fingerprint(col(name)) for name in ("first", "second")
    )
    pairs_df = support.table(spark, "first string, second string", [pair])
    size, similarity = pairs_df.select(
        F.size(left_col), jaccard_similarity(left_col, right_col)
    ).first()
    assert similarity == pytest.approx(1 / 3, abs=0.02)
    assert size > 200


def test_sizes_within_threshold_map_to_same_or_adjacent_partitions(spark):
    size = col("id")
    partition_gap = length_partition(floor(size * 5 / 4), 0.8) - length_partition(
        size, 0.8
    )
    assert spark.range(1, 100_000).agg(F.max(partition_gap)).first()[0] == 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_all_pairs_reference(spark, sample, threshold):
    base_text = generate_text("base", 200)
    rows = [(2000 + n, replace_random_words(base_text, n, n)) for n in range(60)]
    rows += [*support.load_sample_documents(sample), *make_edge_case_rows()]
    signature_sets = [extract_spot_signatures(text) for _, text in rows]
    component_ids = support.brute_force_components(
        rows, signature_sets, Fraction(str(threshold))
    )
    expected = sort_null_safe(
        (doc_id, component_id) for (doc_id, _), component_id in zip(rows, component_ids)
    )
    assert (
        collect_sorted_tuples(
            group_similar_documents(documents(spark, rows), threshold)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_documents(documents(spark, [])).count() == 0
