"""Near-duplicate detection using LSH forest candidates and exact Jaccard verification."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from reachwise.errors import require_at_least
from reachwise.frames import prepare_lookup_table
from reachwise.llm import linking
from reachwise.llm.batches import map_texts
from reachwise.llm.expressions import (
    document_key,
    matches_document_key,
    unused_column_name,
)
from reachwise.llm.forest import LshForestConfig
from reachwise.llm.words import HashSets, hash_strings, shingle_sets, split_words
from reachwise.operators.components import connected_components
from reachwise.scratch import stage


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
    block_sets: int = linking.BLOCK_SETS,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Each document is represented by its set of shingles of ``shingle_words`` words, as 64-bit
    hashes. Words are split on ASCII whitespace, with A to Z lowercased. A shorter text is one
    shingle; a null text or one without words has none and matches nothing. Two documents are
    similar if the Jaccard similarity of their full sets is at least ``threshold``.

    Identical sets are deduplicated first. The LSH forest then connects each set to its candidate
    neighbours, and each connected neighbourhood is compared exactly. There are no false positives,
    and a similar pair is missed only if no tree connects it. With the default forest and a
    threshold above 0.5, that probability is at most about 1 in 10,000, regardless of how dense the
    neighbourhood is.

    Returns:
        Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and
        ``kept`` (whether that is its own id). Null ids sort last, rows with duplicate ids are
        grouped independently by their text, and other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, threshold, forest, block_sets
    )
    doc_id = col("key.doc_id")
    component_id = col("group_key.doc_id")
    return grouped.select(
        doc_id.alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        coalesce(doc_id == component_id, col("key") == col("group_key")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
    block_sets: int = linking.BLOCK_SETS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties between rows with the same id and text are broken
    arbitrarily.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, threshold, forest, block_sets
    )
    key_col = unused_column_name(documents, "_key")
    is_canonical = col("key") == col("group_key")
    key_counts = grouped.groupBy(
        col("key").alias(key_col), is_canonical.alias("leads")
    ).count()
    duplicate_keys = prepare_lookup_table(
        key_counts.where(~col("leads") | (col("count") > 1))
    )
    unique_docs = documents.join(
        duplicate_keys.select(key_col), matches_document_key(col(key_col)), "anti"
    )
    repeated_canonical_keys = duplicate_keys.where("leads").select(key_col)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    deduplicated = (
        documents.join(repeated_canonical_keys, matches_document_key(col(key_col)))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated)


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    forest: LshForestConfig,
    block_sets: int,
) -> DataFrame:
    """Return ``key``, ``size`` and ``group_key`` for every document."""
    require_at_least(1, shingle_words=shingle_words, block_sets=block_sets)
    threshold_fraction = linking.exact_threshold(threshold)
    texts = documents.select("doc_id", "text")
    signatures = texts.select(
        document_key().alias("key"), _signature(shingle_words, forest).alias("signed")
    )
    staged_signatures = stage(signatures.select("key", "signed.*"), "signatures")
    sets = linking.deduplicate_sets(staged_signatures, "labels", "sketch")
    neighbourhoods = connected_components(forest.candidates(sets, threshold))

    # Recompute full shingle sets from the texts, but only for sets with a candidate neighbour.
    candidates = sets.join(neighbourhoods, "node").select(
        "key", "node", "size", col("component").alias("neighbourhood")
    )
    elements = map_texts(
        lambda t: _shingles(t, shingle_words).to_arrow(), "array<bigint>", col("text")
    )
    members = (
        texts.join(prepare_lookup_table(candidates), matches_document_key(col("key")))
        .dropDuplicates(["node"])
        .select("node", "neighbourhood", "size", elements.alias("elements"))
    )
    components = linking.similarity_components(
        stage(members, "shingles"), threshold_fraction, block_sets
    )
    return linking.with_group_keys(staged_signatures, sets, components)


def _shingles(texts: pa.Array, shingle_words: int) -> HashSets:
    words = split_words(pc.ascii_lower(texts))
    return shingle_sets(
        hash_strings(words.vocabulary)[words.codes], words.offsets, shingle_words
    )


def _signature(shingle_words: int, forest: LshForestConfig) -> Column:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = _shingles(texts, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets.hashes[a:b]) for a, b in pairwise(sets.offsets)
        ]
        fields = [
            np.diff(sets.offsets),
            pa.array(digests, pa.binary()),
            *forest.sign(sets),
        ]
        return pa.StructArray.from_arrays(
            fields, ["size", "digest", "labels", "sketch"]
        )

    schema = "size bigint, digest binary, labels array<bigint>, sketch binary"
    return map_texts(compute_signatures, schema, col("text"))
