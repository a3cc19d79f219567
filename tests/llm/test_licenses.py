"""Tests for license scanning against a brute-force shingle containment reference."""

import re

import pytest

from reachwise.errors import InputError
from reachwise.llm import queries
from reachwise.llm.license_notices import NOTICES, load_license_templates
from reachwise.llm.licenses import plan_bands, scan_licenses
from tests.llm import support
from tests.llm.support import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def expected_license_matches(rows, notices=NOTICES, min_containment=0.8):
    templates = [(name, license, shingles(text)) for name, license, text in notices]
    return sort_null_safe(
        (
            doc_id,
            license,
            name,
            len(doc_shingles & notice_shingles),
            len(doc_shingles & notice_shingles) / len(notice_shingles),
        )
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for name, license, notice_shingles in templates
        if notice_shingles
        and len(doc_shingles & notice_shingles) / len(notice_shingles)
        >= min_containment
    )


def test_sample_corpus_matches_reference(spark, sample):
    matches_df = queries.license_matches(spark, sample.folder)
    support.assert_native_plan(matches_df)
    assert (
        collect_sorted_tuples(matches_df)
        == expected_license_matches(support.load_sample_documents(sample))
        != []
    )


def test_detects_notices_at_any_offset_with_edge_case_rows(spark, any_plan):
    rows = [
        (
            10 * index + offset,
            f"{generate_text(index, offset)} {text.upper()}\n{generate_text(offset, 3 * offset)}",
        )
        for index, (_, _, text) in enumerate(NOTICES)
        for offset in range(6)
    ]
    notice = "Released under the MIT License."
    rows += [
        *make_edge_case_rows(),
        (None, notice),
        (7000, notice),
        (7000, notice),
        (7000, "no notice here"),
    ]
    rows.append((7001, f"{generate_text('long', 100_000)} All rights reserved"))
    expected = expected_license_matches(rows)
    assert len(expected) >= 6 * len(NOTICES) + 4
    assert (
        collect_sorted_tuples(
            scan_licenses(documents(spark, rows), load_license_templates(spark))
        )
        == expected
    )


def test_matches_lightly_edited_notice_but_not_fragment(spark):
    mit_grant = next(text for name, _, text in NOTICES if name == "mit-grant")
    rows = [
        (1, mit_grant.replace("any person", "anyone")),
        (2, mit_grant[:120]),
        (3, "CC BY-NC 4.0"),
    ]
    matches_df = scan_licenses(documents(spark, rows), load_license_templates(spark))
    assert collect_sorted_tuples(matches_df, "doc_id", "license") == [
        (1, "MIT"),
        (3, "CC-BY-NC-4.0"),
    ]


def test_handles_long_duplicate_short_and_null_custom_templates(spark):
    terms = generate_text("terms", 400)
    notices = [
        ("terms", "Own", terms),
        ("short", "Own", "two words"),
        ("null", None, None),
    ]
    templates_df = support.table(
        spark, "template string, license string, text string", notices * 2
    )
    rows = [(n, support.replace_random_words(terms, n, 4 * n)) for n in range(12)]
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, rows), templates_df)
    ) == expected_license_matches(rows, notices)


def test_empty_input_returns_no_rows(spark):
    templates_df = load_license_templates(spark)
    assert scan_licenses(documents(spark, []), templates_df).count() == 0
    assert (
        scan_licenses(
            documents(spark, [(1, generate_text(1, 20))]), templates_df.limit(0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("similarity", [0.1, 0.125, 0.44, 0.625])
def test_plans_minimum_bands_for_target_miss_probability(similarity):
    banding = plan_bands(similarity, 1e-4)
    assert banding.miss_probability(similarity) <= 1e-4
    assert banding._replace(bands=banding.bands - 1).miss_probability(similarity) > 1e-4


def test_rejects_zero_min_containment(spark):
    with pytest.raises(InputError):
        scan_licenses(
            documents(spark, []), load_license_templates(spark), min_containment=0
        )
