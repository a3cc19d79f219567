"""Test bit-sliced arithmetic and top-k search against brute-force inner products."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachwise.llm import queries, top_k
from reachwise.llm.bit_slices import BitSlices
from tests.llm.support import sort_null_safe, table, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(rows, is_query, k):
    quantised = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id in {vec_id for vec_id, _ in quantised if is_query(vec_id)}:
        query = min(vector for vec_id, vector in quantised if vec_id == query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantised
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sort_null_safe(hits)


def run_top_k_search(spark, rows, k, block_values=2**20, block_queries=4096):
    vectors = top_k.quantise(table(spark, VECTORS_SCHEMA, rows))
    index = top_k.build_index(vectors, block_values)
    return collect_sorted_tuples(
        top_k.search(index, vectors.where("vec_id % 10 = 0"), k, block_queries)
    )


@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.sampled_from([1, 2, 600, 2**40, 2**63 - 1]),
)
@settings(max_examples=60, deadline=None)
def test_bit_slices_return_exact_top_k(seed, count, bound):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-bound, bound, (count, 5))
    query = rng.integers(-bound, bound, 5)
    eligible = rng.random(count) < 0.9
    inner_products = vectors.astype(object) @ query.astype(object)
    expected = sorted((-inner_products[row], row) for row in np.flatnonzero(eligible))[
        :7
    ]
    rows, scores = BitSlices.of(vectors).top(query, 7, eligible)
    assert sorted((-score, row) for score, row in zip(scores, rows)) == expected


@pytest.mark.parametrize("blocks", [{}, {"block_values": 50, "block_queries": 4}])
def test_search_handles_ties_duplicates_and_edge_case_vectors(spark, blocks):
    rng = np.random.default_rng(0)
    rows = [(n, (rng.integers(-2, 3, 4) / 7).tolist()) for n in range(-20, 200)]
    rows += [(n, [0.5] * 4) for n in range(200, 300)] + rows[25:45]
    rows += [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (None, [9.0]),
    ]
    rows += [
        (340, []),
        (350, [1e5]),
        (360, [0.1] * 9),
        (360, [0.3] * 4),
        (370, [0.0] * 4),
    ]
    assert run_top_k_search(spark, rows, 10, **blocks) == brute_force_top_k(
        rows, lambda n: n % 10 == 0, 10
    )


@pytest.mark.parametrize("ids", [[], [1], [10], [10, 11, 20]])
def test_search_with_fewer_than_k_rows(spark, ids):
    rows = [(n, [n / 64, -1.0]) for n in ids]
    assert run_top_k_search(spark, rows, 10) == brute_force_top_k(
        rows, lambda n: n % 10 == 0, 10
    )


def test_scores_saturate_on_int64_overflow(spark):
    rows = [(0, [3e38]), (1, [3e38]), (2, [-3e38]), (3, [0.0])]
    assert [hit[2:] for hit in run_top_k_search(spark, rows, 3)] == [
        (1, 2**63 - 1),
        (3, 0),
        (2, 1 - 2**63),
    ]


def test_nearest_embeddings_match_brute_force_on_sample_data(spark, sample):
    rows = (
        queries.table(spark, sample.folder, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = collect_sorted_tuples(queries.nearest_embeddings(spark, sample.folder))
    assert actual == brute_force_top_k(rows, lambda n: n % 100 == 0, 10) != []
