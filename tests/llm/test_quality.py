"""Tests for the quality classifier: likelihood gradient, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from reachwise.errors import InputError
from reachwise.llm import ordinal, quality, queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(seed, grade):
    """Generate synthetic text with more positive words and less noise at higher grades."""
    positive_words = ["fair", "good", "fine", "superb"][:grade]
    return " ".join(
        [generate_text(seed, 40), *positive_words, *["###"] * (10 * (4 - grade))]
    )


@pytest.fixture(scope="module")
def five_grades(spark):
    rows = [(doc_id, generate_graded_text(doc_id, doc_id % 5)) for doc_id in range(400)]
    ratings = [(doc_id, doc_id % 5) for doc_id in range(400)]
    ratings += [
        (None, 1),
        (3, None),
        (4, 9),
        (9001, 4),
        (9002, 4),
        (9005, 2),
        (9005, 3),
        (777, 0),
    ]
    training_dfs = documents(spark, rows + make_edge_case_rows()), table(
        spark, RATINGS_SCHEMA, ratings
    )
    return quality.train_quality_model(*training_dfs, top_grade=4)


def test_cumulative_link_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    dense_features = rng.normal(size=(40, 3))
    grades = rng.integers(4, size=40)
    base_params = rng.normal(size=6)
    features = ordinal.SparseRows(
        40, *np.nonzero(dense_features), dense_features.ravel()
    )

    def loss(params):
        bounds = np.concatenate(
            [[-np.inf], ordinal.decode_thresholds(params[3:]), [np.inf]]
        )
        tail_probs = 1 / (1 + np.exp(bounds - (dense_features @ params[:3])[:, None]))
        return -np.log(-np.diff(tail_probs)[np.arange(40), grades]).sum()

    numerical_gradient = [
        (loss(base_params + step) - loss(base_params - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert ordinal.gradient(base_params, features, grades, 3) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_predicts_grades_of_held_out_documents(spark, five_grades):
    assert list(five_grades.thresholds) == sorted(set(five_grades.thresholds))
    held_out_df = documents(
        spark, [(n, generate_graded_text(n, n % 5)) for n in range(1000, 1100)]
    )
    predictions = quality.grade_documents(
        held_out_df, five_grades, min_grade=3
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - row.doc_id % 5) for row in predictions]) < 0.1
    )
    assert all(row.kept == (row.doc_id % 5 >= 3) for row in predictions)


def test_separates_clean_from_junk_and_toxic_on_held_out_sample(spark, sample):
    corpus_df = queries.table(spark, sample.folder, "documents")
    ratings_df = queries.load_ratings(spark, sample.folder)
    is_held_out = col("doc_id") % 4 == 0
    model = quality.train_quality_model(
        corpus_df, ratings_df.where(~is_held_out), queries.CLEAN
    )
    graded_df = quality.grade_documents(corpus_df, model, queries.CLEAN).join(
        ratings_df, "doc_id"
    )
    by_grade = graded_df.where(is_held_out).groupBy("grade")
    retention_rates = dict(by_grade.agg(avg(col("kept").cast("int"))).collect())
    assert (
        retention_rates[queries.CLEAN] >= 0.95 and retention_rates[queries.JUNK] <= 0.1
    )
    assert retention_rates[queries.TOXIC] <= 0.25


def test_single_toxic_word_rejects_document_regardless_of_suffix(spark):
    # The toxic words are synthetic placeholders.
    def make_training_text(seed, grade):
        extra_words = [
            [f"grumbl{seed}x{n}" for n in range(1 + seed % 7)],
            ["###"] * 30,
            [],
        ][grade]
        return " ".join([generate_text(seed, 60), *extra_words])

    ratings = [(doc_id, min(doc_id % 6, 2)) for doc_id in range(300)]
    corpus_df = documents(
        spark,
        [(doc_id, make_training_text(doc_id, grade)) for doc_id, grade in ratings],
    )
    model = quality.train_quality_model(
        corpus_df, table(spark, RATINGS_SCHEMA, ratings), top_grade=2
    )
    clean_rows = [
        (num_words, generate_text("unseen", num_words)) for num_words in (20, 200, 2000)
    ]
    toxic_rows = [(-num_words, f"{text} Grumblers!") for num_words, text in clean_rows]
    selected_df = quality.select_documents(
        documents(spark, clean_rows + toxic_rows), model, min_grade=2
    )
    assert collect_sorted_tuples(selected_df, "doc_id", "text") == clean_rows


def test_grading_and_selection_agree_on_edge_case_rows(spark, five_grades):
    corpus_df = documents(spark, make_edge_case_rows())
    graded_df = quality.grade_documents(corpus_df, five_grades, min_grade=1)
    assert graded_df.count() == len(make_edge_case_rows())
    blank_df = graded_df.where(col("doc_id").isin(9001, 9002, 9003))
    assert set(collect_sorted_tuples(blank_df.drop("doc_id"))) == {(0.0, 0.0, False)}
    selected_df = quality.select_documents(corpus_df, five_grades, min_grade=1)
    assert selected_df.columns == corpus_df.columns
    assert (
        collect_sorted_tuples(selected_df, "doc_id")
        == collect_sorted_tuples(graded_df.where("kept"), "doc_id")
        != []
    )


@pytest.mark.parametrize("ratings", [[], [(1, 2), (2, 2)]])
def test_keeps_all_nonblank_documents_without_negative_examples(spark, ratings):
    corpus_df = documents(
        spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30)), (3, "### ###")]
    )
    model = quality.train_quality_model(
        corpus_df, table(spark, RATINGS_SCHEMA, ratings), top_grade=2
    )
    assert quality.select_documents(corpus_df, model, min_grade=2).count() == 3
    assert quality.grade_documents(corpus_df.limit(0), model, min_grade=2).count() == 0
    with pytest.raises(InputError):
        quality.select_documents(corpus_df, model, min_grade=3)


def test_model_is_independent_of_partitioning(spark):
    corpus_df = documents(
        spark,
        [(doc_id, generate_graded_text(doc_id, doc_id % 5)) for doc_id in range(200)],
    )
    ratings_df = table(
        spark, RATINGS_SCHEMA, [(doc_id, doc_id % 5) for doc_id in range(200)]
    )
    first_model, second_model = (
        quality.train_quality_model(
            corpus_df.repartition(num_partitions), ratings_df, 4, max_examples=120
        )
        for num_partitions in (1, 7)
    )
    assert first_model.thresholds == second_model.thresholds and np.array_equal(
        first_model.weights, second_model.weights
    )


def test_max_entries_limits_training_sample_size(spark):
    corpus_df = documents(
        spark, [(n, "good one" if n % 2 else "poor one") for n in range(200)]
    )
    ratings_df = table(
        spark, RATINGS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(200)]
    )
    entries_per_doc = len(quality.text_features(pa.array(["good one"])).row)
    max_entries_model = quality.train_quality_model(
        corpus_df, ratings_df, 1, max_entries=50 * entries_per_doc
    )
    max_examples_model = quality.train_quality_model(
        corpus_df, ratings_df, 1, max_examples=50
    )
    assert max_entries_model.weights.any() and np.array_equal(
        max_entries_model.weights, max_examples_model.weights
    )


def test_model_save_load_round_trip(spark, five_grades, tmp_path):
    five_grades.save(spark, f"{tmp_path}/model")
    loaded_model = quality.QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded_model.thresholds == five_grades.thresholds
    assert np.array_equal(loaded_model.weights, five_grades.weights)
