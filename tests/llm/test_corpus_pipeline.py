"""Integration tests for the corpus pipeline stages."""

from pyspark import TaskContext
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from reachwise.llm import queries
from reachwise.scratch import stage
from tests.llm import support
from tests.llm.support import documents, make_edge_case_rows, collect_sorted_tuples


def iter_stage_results(spark, docs_df, folder):
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, folder), name)
        yield docs_df


def ids(df):
    return {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}


def test_each_stage_transforms_previous_stage_output(spark, sample):
    corpus_df = queries.table(spark, sample.folder, "documents")
    clean_ratings_df = queries.load_ratings(spark, sample.folder).where(
        col("grade") == queries.CLEAN
    )
    long_clean_df = corpus_df.join(clean_ratings_df, "doc_id", "semi").where(
        "n_chars BETWEEN 2000 AND 4000"
    )
    texts = sorted(
        {
            " ".join(text.split())
            for (text,) in collect_sorted_tuples(long_clean_df, "text")
        }
    )[::10]
    passage = "\n".join(text[:400] for text in texts[:3])
    # Synthetic junk and duplicate documents.
    rows = [
        (1, "BUY!! NOW!! " * 80),
        (2, f"{texts[3]}\n{passage}"),
        (3, f"{passage}\n{texts[4]}"),
        (4, passage),
        (5, support.replace_random_words(texts[4], 0, 2)),
        (6, texts[5]),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    selected_df, cleaned_df, deduped_df, packed_df = iter_stage_results(
        spark, docs_df, sample.folder
    )
    assert [ids(selected_df), ids(cleaned_df)] == [{2, 3, 4, 5, 6}, {2, 3, 5, 6}]
    assert collect_sorted_tuples(cleaned_df.where("doc_id = 3"), "text", "n_chars") == [
        (texts[4], len(texts[4]))
    ]
    assert ids(deduped_df) == ids(packed_df) == {2, 3, 6}
    assert (
        selected_df.dtypes == cleaned_df.dtypes == deduped_df.dtypes == docs_df.dtypes
    )


def test_stages_handle_edge_cases_and_empty_input(spark, sample):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    selected_df, cleaned_df, deduped_df, packed_df = (
        transform(spark, docs_df, sample.folder)
        for _, transform in corpus_pipeline.STAGES
    )
    assert not ids(selected_df) & {9001, 9002, 9003}
    assert collect_sorted_tuples(cleaned_df) == collect_sorted_tuples(docs_df)
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        docs_df.distinct()
    )
    assert packed_df.where("piece = 0").count() == len(make_edge_case_rows())
    assert all(
        df.isEmpty()
        for df in iter_stage_results(spark, docs_df.limit(0), sample.folder)
    )


def test_task_retries_do_not_change_stage_output(spark, sample):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss made up for the test")

    base_text = support.generate_text("base", 200, line_words=20)
    rows = [
        (n, support.replace_random_words(base_text, n % 9, 1)) for n in range(20)
    ] + [(20, "other")]
    docs_df = (
        documents(spark, rows, clashing=False).withColumn("n_chars", lit(0)).coalesce(2)
    )
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    for transform in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.pack_sequences,
    ):
        retried_df, baseline_df = (
            transform(spark, df, sample.folder) for df in (flaky_df, docs_df)
        )
        assert collect_sorted_tuples(retried_df) == collect_sorted_tuples(baseline_df)
    assert ids(
        corpus_pipeline.drop_near_duplicates(spark, flaky_df, sample.folder)
    ) == {0, 20}


def test_pipeline_keeps_clean_originals_and_drops_junk_and_toxic_documents(
    spark, sample
):
    packed_ids = ids(corpus_pipeline.run(spark, sample.folder))
    grades = dict(queries.load_ratings(spark, sample.folder).collect())
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(support.load_sample_documents(sample))
    }
    assert packed_ids <= set(first_id_by_text.values())

    def compute_retention_rate(grade):
        rated_ids = [
            doc_id
            for doc_id in first_id_by_text.values()
            if grades.get(doc_id) == grade
        ]
        return len(packed_ids.intersection(rated_ids)) / len(rated_ids)

    assert (
        compute_retention_rate(queries.CLEAN) > 0.9
        and compute_retention_rate(queries.JUNK) < 0.05
    )
    assert compute_retention_rate(queries.TOXIC) < 0.05
