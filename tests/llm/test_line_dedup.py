"""Tests for line-window deduplication against a sequential reference implementation."""

import random
from itertools import pairwise

import pytest

from reachwise.llm import queries
from reachwise.llm.line_dedup import remove_repeated_lines
from tests.llm import support
from tests.llm.support import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def deduplicate_sequentially(rows, width=3):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        for start in range(len(nonblank_indices) - width + 1):
            window_indices = nonblank_indices[start : start + width]
            window = tuple(lines[index].strip(" \t\r") for index in window_indices)
            if window in seen_windows:
                removed_indices.update(window_indices)
            seen_windows.add(window)
        for prev_index, next_index in pairwise(nonblank_indices):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        retained_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = text and "\n".join(retained_lines)
    return sort_null_safe((row[0], results[row]) for row in rows)


def test_removes_duplicate_windows_and_reports_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc\nd"),
        (5, "p\nq\nr\nmid\np\nq\nr\nend\nb\nc\nd\n"),
    ]
    actual = collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text", "removed_spans"
    )
    assert actual == [
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [(1, 5)]),
        (3, "a\nb\nz\nc\nd", []),
        (4, "", [(0, 3)]),
        (5, "p\nq\nr\nmid\nend\n", [(4, 6), (8, 10)]),
    ]


@pytest.mark.parametrize("width", [1, 3, 4])
def test_random_and_edge_case_rows_match_reference(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", " c", "d", "e", "f", "", " ", "é"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(150)]
    rows += [*make_edge_case_rows(), (None, rows[3][1]), (9010, "same line\n" * 50_000)]
    corpus_df = documents(spark, rows).repartition(5)
    cleaned_df = remove_repeated_lines(corpus_df, width)
    assert cleaned_df.columns == corpus_df.columns
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text"
    ) == deduplicate_sequentially(rows, width)
    assert set(collect_sorted_tuples(cleaned_df, "key", "_key", "_fresh", "_edit")) == {
        ("extra",) * 4
    }


def test_sample_corpus_matches_reference(spark, sample):
    cleaned_df = queries.deduplicated_lines(spark, sample.folder)
    support.assert_native_plan(cleaned_df)
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text"
    ) == deduplicate_sequentially(support.load_sample_documents(sample))
    assert cleaned_df.where("removed_lines > 0").count() > 0


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
