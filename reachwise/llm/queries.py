"""Predefined queries that apply the text operators to a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    when,
)

from reachwise.llm import line_dedup, near_dedup, packing, quality, top_k
from reachwise.llm.bpe import ByteLevelBpe
from reachwise.llm.license_notices import load_license_templates
from reachwise.llm.licenses import scan_licenses
from reachwise.llm.merges import ID_TYPE
from reachwise.llm.tokens import tokenizer_path
from reachwise.llm.url_filter import ALLOW, BLOCK, SiteRule, filter_urls, tokenize_url
from reachwise.llm.url_rules import mine_rules
from reachwise.scratch import stage

# Ordinal document grades. Each toxic word lowers the score further, so TOXIC must be the lowest:
# making it a middle grade would limit the magnitude of those words' weights.
TOXIC, JUNK, CLEAN = range(3)

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels as ``doc_id`` and ``grade``, with a null grade for inconclusive labels."""
    is_high_quality = col("quality") == 1
    is_toxic = col("toxic") == 1
    grade = (
        when(is_toxic, TOXIC)
        .when(~is_high_quality, JUNK)
        .when(is_high_quality & ~is_toxic, CLEAN)
    )
    return table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on the folder's labelled documents."""
    documents = table(spark, folder, "documents")
    return quality.train_quality_model(
        documents, load_ratings(spark, folder), top_grade=CLEAN
    )


def pack_training_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, with each piece's token ids and their CRC-32."""
    pieces = packing.pack_documents(documents, tokenizer_path(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    output_cols = (
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "ids",
    )
    return pieces.select(*output_cols)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the common license notices in all documents."""
    return scan_licenses(
        table(spark, folder, "documents"), load_license_templates(spark)
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents and flag those with at least a 50% probability of being clean."""
    documents = table(spark, folder, "documents")
    return quality.grade_documents(
        documents, quality_model(spark, folder), min_grade=CLEAN
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line passages across all documents, keeping the first occurrence."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).select(
        "*",
        aggregate(
            "removed_spans",
            lit(0),
            lambda acc, span: acc + span.last_line - span.first_line + 1,
        ).alias("removed_lines"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece."""
    return pack_training_documents(table(spark, folder, "documents")).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = table(spark, folder, "documents")
    return near_dedup.near_duplicate_groups(documents, shingle_words=3, threshold=0.85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page using the site rules and rules mined from rated pages.

    Ratings are joined on ``page_id = doc_id``. Pages graded below ``CLEAN`` are labelled unwanted.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    ratings_by_page = load_ratings(spark, folder).groupBy(
        col("doc_id").alias("page_id")
    )
    labels = stage(
        ratings_by_page.agg((F.min("grade") < CLEAN).alias("unwanted")), "page-labels"
    )
    examples = pages.join(labels, "page_id").withColumn(
        "tokens", tokenize_url(col("url"))
    )
    classified = filter_urls(pages, mine_rules(examples), SITE_RULES)
    mined_cols = (
        array_join("mined_rule.tokens", " ").alias("mined_rule"),
        "mined_rule.confidence",
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", *mined_cols)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    codec = ByteLevelBpe(spark, tokenizer_path(BYTE_LEVEL_TOKENIZER))
    documents = table(spark, folder, "documents")
    return documents.select(
        "doc_id", codec.round_trip(col("text")).alias("trip")
    ).select(
        "doc_id",
        (length("trip.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.text", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is a multiple of 100."""
    vectors = top_k.quantise(table(spark, folder, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors), vectors.where(col("vec_id") % 100 == 0), k=10
    )
