"""Word tokenization and shingle hashing for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reachwise.llm.batches import (
    list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
)

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class HashSets(NamedTuple):
    """The hash set of text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return one list of signed integers per text."""
        return list_array(self.hashes.view(np.int64), self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = counts_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend(prefix_hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Return the updated sequence hashes after appending one element to each sequence."""
    mixed = (prefix_hashes ^ (prefix_hashes >> 29)) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> 32)) + next_values


def distinct_hashes(hashes: np.ndarray, offsets: np.ndarray) -> HashSets:
    """Deduplicate each text's hashes. This sorts each text's slice of ``hashes`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[offsets < len(hashes)]] = True
    return HashSets(hashes[is_first], counts_to_offsets(is_first)[offsets])


def shingle_sets(word_hashes: np.ndarray, offsets: np.ndarray, width: int) -> HashSets:
    """Return each text's distinct ``width``-word shingle hashes.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    word_counts = np.diff(offsets)
    text_indices = offsets_to_parent_indices(offsets)
    word_indices = np.arange(len(word_hashes))
    # Zero padding prevents shingles from crossing text boundaries.
    padded = np.zeros(len(word_indices) + (len(word_counts) + 1) * width, np.uint64)
    padded_indices = word_indices + text_indices * width
    padded[padded_indices] = word_hashes
    shingles = padded[:-width]
    for step in range(1, width):
        shingles = extend(shingles, padded[step : step - width])
    num_shingles = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    is_start = word_indices < (offsets[:-1] + num_shingles)[text_indices]
    return distinct_hashes(
        shingles[padded_indices[is_start]], counts_to_offsets(num_shingles)
    )
