"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size, sort_array

from reachwise.llm import linking, queries
from reachwise.llm.forest import LshForestConfig
from reachwise.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from reachwise.llm.words import HashSets
from reachwise.operators.components import connected_components
from tests.llm import support
from tests.llm.support import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    replace_random_words,
)
from tests.support import set_options


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    component_ids = support.brute_force_components(
        rows, shingle_sets, Fraction(str(threshold))
    )
    return sort_null_safe(
        (row[0], len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    )


def find_similar_pairs(shingle_sets, threshold):
    """Find pairs meeting the Jaccard threshold; 0/1 matrix products handle thousands of sets."""
    doc_frequencies = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    shared_shingles = [
        shingle for shingle, count in doc_frequencies.items() if count > 1
    ]
    incidence = np.array(
        [
            [shingle in shingle_set for shingle in shared_shingles]
            for shingle_set in shingle_sets
        ],
        float,
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    pairs = []
    for start in range(0, len(shingle_sets), 100):
        intersection = incidence[start : start + 100] @ incidence[start:].T
        union = sizes[start : start + 100, None] + sizes[start:] - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        pairs += map(tuple, (np.argwhere(np.triu(is_similar, 1)) + start).tolist())
    return pairs


def collect_components(df):
    return collect_sorted_tuples(df, "doc_id", "n_shingles", "component_id")


def test_sample_corpus_matches_reference(spark, sample):
    groups_df = queries.near_duplicates(spark, sample.folder)
    assert collect_components(groups_df) == brute_force_near_dedup(
        support.load_sample_documents(sample), 3, 0.85
    )
    assert groups_df.where("kept != (doc_id = component_id)").count() == 0


def test_exact_threshold_and_transitive_grouping_with_edge_case_rows(spark):
    words = [f"w{n}" for n in range(400)]
    rows = [(1, " ".join(words[:22])), (2, " ".join(words[:19]).upper())]
    rows += [(3, " ".join(words[30:52])), (4, " ".join(words[30:48]))]
    rows += [(100 - step, " ".join(words[100 + 4 * step :][:80])) for step in range(40)]
    rows += [
        (5, "Two words"),
        (6, "two\t\nWORDS "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
    ]
    rows += [*make_edge_case_rows(), (None, "two words")]
    actual = collect_components(near_duplicate_groups(documents(spark, rows), 3, 0.85))
    assert actual == brute_force_near_dedup(rows, 3, 0.85)
    assert {
        (2, 17, 1),
        (4, 16, 4),
        (100, 78, 61),
        (6, 1, 5),
        (9, 1, 9),
        (9002, 0, 9002),
    } < {*actual}


def test_preserves_connectivity_in_cluster_spanning_many_blocks(spark):
    """Most documents are connected only through a few hubs, or only to one other document."""
    base_text = generate_text("crowd", 200)
    texts = [
        replace_random_words(base_text, n, random.Random(n).randint(3, 9))
        for n in range(260)
    ]
    texts += [
        replace_random_words(text, 1000 + n, 1) for n, text in enumerate(texts[:60])
    ] + [base_text]
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows, 3, 0.85)
    assert 50 < len({component_id for _, _, component_id in expected}) < 200
    groups_df = near_duplicate_groups(documents(spark, rows), 3, 0.85, block_sets=12)
    assert collect_components(groups_df) == expected


def test_finds_near_duplicates_among_thousands_of_below_threshold_variants(spark):
    """By size, all below-threshold variants sort between the original and its near-duplicates."""
    # Synthetic data: most variants are only about 50% similar to the original.
    base_text = generate_text("buried", 120)
    near_duplicates = [
        f"{base_text} {generate_text(f'ending{n}', 18)}" for n in range(3)
    ]
    variants = [f"{replace_random_words(base_text, n, 16)} more" for n in range(12_000)]
    rows = list(enumerate([base_text, *near_duplicates, *variants]))
    expected_pairs = find_similar_pairs(
        [shingles(text, 3) for _, text in rows], Fraction("0.85")
    )
    assert expected_pairs == [(0, 1), (0, 2), (0, 3)]
    groups_df = near_duplicate_groups(documents(spark, rows), 3, 0.85)
    assert collect_sorted_tuples(
        groups_df.where("NOT kept"), "component_id", "doc_id"
    ) == sort_null_safe(expected_pairs)


@pytest.mark.parametrize("threshold, label_step", [(0.85, 0), (0.8, 600)])
def test_connects_all_sets_sharing_long_lsh_prefix(spark, threshold, label_step):
    """The sketches are unrelated, and a lower threshold requires a shorter common prefix."""
    rows = [
        (
            n,
            10,
            [(n // 100 << 16) + n % 100 * label_step] * 32,
            random.Random(n).randbytes(32),
        )
        for n in range(200)
    ]
    schema = "node bigint, size bigint, labels array<bigint>, sketch binary"
    edges_df = LshForestConfig().candidates(
        support.table(spark, schema, rows, False), threshold
    )
    groups_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(collect_set("node").alias("of"))
    )
    assert collect_sorted_tuples(groups_df, sort_array("of")) == [
        ([*range(100)],),
        ([*range(100, 200)],),
    ]


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark):
    """Two extra documents match a single variant each, and two more match only each other."""
    base_text = generate_text("original", 200)
    texts = [replace_random_words(base_text, n, 5) for n in range(600)] + [base_text]
    texts += [
        replace_random_words(text, 1000 + n, 1) for n, text in enumerate(texts[:2])
    ]
    texts += [
        replace_random_words(replace_random_words(base_text, 2000, 8), n, 1)
        for n in (2001, 2002)
    ]
    rows = list(enumerate(texts))
    with mock.patch.object(linking, "_links", wraps=linking._links) as links_spy:
        actual = collect_components(
            near_duplicate_groups(documents(spark, rows), 3, 0.85, block_sets=12)
        )
    assert actual == brute_force_near_dedup(rows, 3, 0.85)
    assert {component_id for _, _, component_id in actual} == {0, 603}
    call_args = (call.args[:2] for call in links_spy.call_args_list)
    num_shuffled_sets = sum(
        sets_df.agg(F.sum(size(assignments))).first()[0]
        for sets_df, assignments in call_args
    )
    assert num_shuffled_sets < 15 * len(rows)


def test_compares_neighbours_across_single_row_range_partitions(spark):
    base_text = generate_text("pair", 300)
    corpus_df = documents(
        spark, [(1, base_text), (2, replace_random_words(base_text, 1, 1))]
    )
    spark_options = {
        "spark.sql.shuffle.partitions": 17,
        "spark.sql.adaptive.enabled": False,
    }
    with set_options(spark, spark_options):
        groups_df = near_duplicate_groups(corpus_df, forest=LshForestConfig(trees=8))
        assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
            (1, 1),
            (2, 1),
        ]


def test_keeps_one_row_per_group_and_preserves_columns(spark, any_plan):
    base_text = generate_text("kept", 150)
    rows = [
        (n, replace_random_words(base_text, n % 60, 1)) for n in range(90)
    ] + make_edge_case_rows()
    rows += [
        (0, rows[0][1]),
        (None, base_text),
        (None, generate_text("unnamed", 30, line_words=5)),
    ]
    corpus_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    expected_ids = [
        0,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9006,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert collect_sorted_tuples(deduped_df, "doc_id", "_key") == sort_null_safe(
        (doc_id, "extra") for doc_id in expected_ids
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert collect_components(near_duplicate_groups(documents(spark, rows))) == [
        (n, 0, n) for n, _ in rows
    ]


def test_signature_collision_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**64, size=(50, 300), dtype=np.uint64)
    hash_sets = HashSets(
        np.stack([hashes[:, :270], hashes[:, 30:]], 1).ravel(), np.arange(101) * 270
    )
    signatures = (
        LshForestConfig()
        .sign(hash_sets)[0]
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(50, 2, -1)
    )
    assert (signatures[:, 0] == signatures[:, 1]).mean() == pytest.approx(0.8, abs=0.02)


def test_prefix_depth_adapts_to_label_density():
    labels = [0x0101010101010100 + n for n in range(3)] + [
        0x0101020000000000,
        0x0101020000000001,
    ]
    labels += [
        0x0101020000000002,
        0x0202010000000000,
        0x0202020000000000,
        0x0202030000000000,
    ]
    left, right = LshForestConfig(neighbours=2).neighbour_pairs(
        np.zeros(9), np.array(labels)
    )
    cluster_pairs = {
        (a + offset, b + offset)
        for a, b in [(0, 1), (1, 2), (0, 2)]
        for offset in (0, 3, 6)
    }
    assert set(zip(left.tolist(), right.tolist())) == cluster_pairs | {(2, 3)}
