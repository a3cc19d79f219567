"""A quality classifier: ordinal regression from hashed text features to graded ratings."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, size, xxhash64

from reachwise.errors import InputError, require_at_least
from reachwise.frames import create_local_dataframe
from reachwise.llm import ordinal
from reachwise.llm.batches import (
    get_bytes_and_offsets,
    list_array,
    map_texts,
    offsets_to_parent_indices,
)
from reachwise.llm.words import extend, hash_strings, shingle_sets, split_words
from reachwise.scratch import checkpoint
from reachwise.sources.tables import write_table

NUM_FEATURES = 2**20

# The first indices are reserved for repetition and word-shape features. Hashed words use the rest.
_FORM_FEATURES = 2**12
_REPETITION_WIDTHS = (1, 3)
_STEM_LETTERS = (3, 5, 7)

# Word features use the square root of the capped term frequency, with mild length normalisation.
_MAX_OCCURRENCES = 4
_TYPICAL_WORDS = 250
_SMOOTHING_WORDS = 50
_LENGTH_EXPONENT = 0.2

# Ratio features are in [0, 1]. Scaling lets one outweigh a few words at the same regularisation.
_SHARE_SCALE = 4.0

_MODEL_FIELDS = "columns array<bigint>, values array<float>, thresholds array<double>"


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with feature weights shared by all grades and thresholds between grades."""

    weights: np.ndarray
    thresholds: tuple[float, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by :meth:`save`."""
        columns, values, thresholds = (
            spark.read.schema(_MODEL_FIELDS).parquet(path).first()
        )
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[columns] = values
        return cls(weights, tuple(thresholds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        columns = np.flatnonzero(self.weights)
        row = {
            "columns": columns,
            "values": self.weights[columns],
            "thresholds": self.thresholds,
        }
        write_table(create_local_dataframe(spark, [row], _MODEL_FIELDS), path)

    def score(self, text: Column) -> Column:
        """Score each text in full. Null texts and texts without words score negative infinity."""
        columns = np.flatnonzero(self.weights)
        values = self.weights[columns]

        def score_batch(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            scores = features.times(np.bincount(columns, values, NUM_FEATURES))
            has_words = np.bincount(features.row, minlength=len(texts)) > 0
            return pa.array(np.where(has_words, scores, -np.inf))

        return map_texts(score_batch, "double", text)

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability that a text with this score is graded ``grade`` or higher."""
        if not 1 <= grade <= len(self.thresholds):
            raise InputError(
                f"grade must be from 1 to {len(self.thresholds)}, got {grade}"
            )
        return 1 / (1 + exp(self.thresholds[grade - 1] - score))


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    max_examples: int = 10_000,
    max_entries: int = 8_000_000,
) -> QualityModel:
    """Fit a model to a sample of the rated documents.

    Args:
        ratings: ``doc_id`` and ``grade``, from 0 (worst) to ``top_grade``. Other grades, nulls and
            ratings of unknown documents are ignored. Each document's lowest rating is used.
        max_examples: Maximum sample size. The sample is selected by id hash and is the only data
            collected to the driver. Documents without words are excluded from it.
        max_entries: Maximum number of sparse feature entries across all examples. Very long
            documents reduce the sample size; texts are never truncated.

    With no training examples, the model assigns the top grade to every text that has words.
    """
    require_at_least(
        1, top_grade=top_grade, max_examples=max_examples, max_entries=max_entries
    )
    sample_order = xxhash64("doc_id"), "doc_id"
    sample = (
        ratings.where(col("grade").between(0, top_grade))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    features = map_texts(
        _feature_lists, "columns array<int>, values array<float>", col("text")
    )
    featurised = checkpoint(
        documents.select("doc_id", "text")
        .join(broadcast(checkpoint(sample)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "grade", features.alias("features"))
        .select("doc_id", "grade", "features.*")
    )
    sizes = featurised.select("doc_id", size("columns").alias("size")).where(
        col("size") > 0
    )
    running_totals = sizes.withColumn(
        "entries", F.sum("size").over(Window.orderBy(*sample_order))
    )
    within_limit = broadcast(running_totals.where(col("entries") <= max_entries))
    examples = (
        featurised.join(within_limit, "doc_id", "semi").toArrow().sort_by("doc_id")
    )
    if not examples.num_rows:
        fallback_thresholds = tuple(
            float(grade - top_grade - 20) for grade in range(top_grade)
        )
        return QualityModel(np.zeros(NUM_FEATURES, np.float32), fallback_thresholds)
    rows = np.arange(len(examples), dtype=np.int32).repeat(
        pc.list_value_length(examples["values"])
    )
    entries = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    matrix = ordinal.SparseRows(examples.num_rows, rows, *entries)
    weights, thresholds = ordinal.fit(
        matrix, examples["grade"].to_numpy(), NUM_FEATURES, top_grade
    )
    return QualityModel(weights, tuple(thresholds.tolist()))


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every row, without a shuffle.

    Returns:
        ``doc_id``, ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and
        ``kept`` (whether that reaches ``min_probability``). Null texts and texts without words
        have grade 0. Null and duplicate ids are preserved, and other columns are ignored.
    """
    score = col("score")
    tail_probs = [
        model.tail_probability(score, grade + 1)
        for grade in range(len(model.thresholds))
    ]
    tail_prob = model.tail_probability(score, min_grade)
    return documents.select("doc_id", model.score(col("text")).alias("score")).select(
        "doc_id",
        sum(tail_probs).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("kept"),
    )


def select_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`grade_documents` marks as ``kept``, with all their columns."""
    tail_prob = model.tail_probability(model.score(col("text")), min_grade)
    return documents.where(tail_prob >= min_probability)


def text_features(texts: pa.Array) -> ordinal.SparseRows:
    """Extract hashed term frequencies, word-shape ratios and repetition ratios from each text.

    Word prefixes of several lengths are included so that the model generalises across suffixes.
    Term frequencies are length-normalised because longer texts contain more words by chance.
    """
    words = split_words(texts)
    num_reserved = len(_REPETITION_WIDTHS)
    word_counts = np.diff(words.offsets)
    row_starts = offsets_to_parent_indices(words.offsets) * NUM_FEATURES
    normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    hashes = hash_strings(normalised)
    word_lengths = pc.utf8_length(normalised).to_numpy()[words.codes]
    shapes = (
        num_reserved
        + _hash_word_shapes(words.vocabulary) % (_FORM_FEATURES - num_reserved)
    ).view(np.int64)
    flat_indices = [
        row_starts + columns[words.codes]
        for columns in (shapes, _word_feature_indices(hashes))
    ]
    for length in _STEM_LETTERS:
        stems = _word_feature_indices(_hash_stems(normalised, length))
        flat_indices.append((row_starts + stems[words.codes])[word_lengths >= length])
    flat_indices += [
        np.flatnonzero(word_counts) * NUM_FEATURES + column
        for column in range(num_reserved)
    ]
    flat_indices, occurrences = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    row, column = np.divmod(flat_indices, NUM_FEATURES)

    ratios = occurrences / word_counts[row]
    for feature_index, width in enumerate(_REPETITION_WIDTHS):
        num_distinct = np.diff(
            shingle_sets(hashes[words.codes], words.offsets, width).offsets
        )
        ratios[column == feature_index] = (
            1 - num_distinct / np.maximum(word_counts - width + 1, 1)
        )[word_counts > 0]
    length_norm = (_TYPICAL_WORDS + _SMOOTHING_WORDS) / (word_counts + _SMOOTHING_WORDS)
    scaled_tf = (
        np.sqrt(np.minimum(occurrences, _MAX_OCCURRENCES))
        * (length_norm**_LENGTH_EXPONENT)[row]
    )
    value = np.where(column < _FORM_FEATURES, _SHARE_SCALE * ratios, scaled_tf).astype(
        np.float32
    )
    return ordinal.SparseRows(len(texts), row, column.astype(np.int32), value)


def _word_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (_FORM_FEATURES + hashes % (NUM_FEATURES - _FORM_FEATURES)).view(np.int64)


def _hash_stems(words: pa.Array, prefix_length: int) -> np.ndarray:
    """Hash each word's prefix, salted to distinguish it from an identical whole word."""
    stems = pc.utf8_slice_codeunits(words, 0, prefix_length).dictionary_encode()
    return extend(hash_strings(stems.dictionary), prefix_length)[stems.indices]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's capitalisation and any leading or trailing digit or punctuation mark."""
    data, offsets = get_bytes_and_offsets(words)
    char_classes = np.zeros(256, np.uint64)
    char_classes[list(string.punctuation.encode())] = list(string.punctuation.encode())
    char_classes[list(string.digits.encode())] = ord("0")
    data = np.append(data, np.uint8(0))
    shapes = extend(
        char_classes[data[offsets[:-1]]], char_classes[data[offsets[1:] - 1]]
    )
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower):
        shapes = extend(shapes, predicate(words).to_numpy(zero_copy_only=False))
    return extend(shapes, 0)


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = text_features(texts)
    offsets = np.searchsorted(features.row, np.arange(len(texts) + 1))
    lists = [
        list_array(entries, offsets) for entries in (features.column, features.value)
    ]
    return pa.StructArray.from_arrays(lists, ["columns", "values"])
