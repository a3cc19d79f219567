"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves the columns of ``docs``, including any extra columns. Empty input
produces empty output, and rows with null or duplicate ids get no special handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from reachwise.llm import line_dedup, near_dedup, packing, quality, queries
from reachwise.llm.expressions import unused_column_name
from reachwise.scratch import stage
from reachwise.session import build_session


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the trained classifier flags as junk or toxic."""
    model = queries.quality_model(spark, sf_dir)
    return quality.select_documents(docs, model, min_grade=queries.CLEAN)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and update ``n_chars`` on modified rows.

    Documents that contain only duplicate spans are dropped. Null and empty texts are kept.
    """
    spans_column = unused_column_name(docs, "removed_spans")
    is_modified = size(spans_column) > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    deduped_df = line_dedup.remove_repeated_lines(docs, spans_column=spans_column)
    filtered_df = deduped_df.where(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(spans_column)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingle similarity >= 0.8).

    Texts with no words never match and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a sequence. Null text is treated as empty."""
    return queries.pack_training_documents(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.tables)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
