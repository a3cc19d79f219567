"""Text tokenization. Each token id sequence is a binary value of little-endian 32-bit integers."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from reachwise.llm.batches import concat_binary_segments, map_texts, cache_per_worker
from reachwise.llm.merges import ID_TYPE, BpeMerges
from reachwise.llm.words import split_words

# Normalizer and pre-tokenizer config of a tokenizer that lower-cases words and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Greek and Cyrillic characters and punctuation that are stable under NFC in any order and
# lower-case to a single character.
PLAIN_CHARACTERS = "!-~¡-įı-ʯΈ-ҁҊ-ԯ‐-‧"

# For very long words, the tokenizers library applies BPE merges faster than NumPy does.
_MAX_PLAIN_WORD_LENGTH = 256

_TEXTS_PER_CALL = 256


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def token_ids(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """Encode each text as the ``tokenizers`` library does, without truncation or special tokens.

    The tokenizer file is only needed on the driver. A null text produces no token ids.
    """
    get_encoder = cache_per_worker(
        spark, Path(tokenizer_file).read_text("utf-8"), Encoder
    )
    return map_texts(lambda texts: get_encoder().encode(texts), "binary", text)


class Encoder:
    """A batch encoder for any tokenizer, with a fast path for those that encode lower-cased words.

    The fast path encodes each distinct word once per batch and uses vectorised NumPy BPE merges
    for words made of ``PLAIN_CHARACTERS``. Both paths produce the same token ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        supports_fast_path = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(token.split() == [token] for token in self._added)
        )
        self._merges = BpeMerges(config["model"]) if supports_fast_path else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if self._merges is None:
            return self._encode_any(texts)
        words = split_words(texts)
        return concat_binary_segments(
            self._encode_words(words.vocabulary).take(words.codes), words.offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        use_fallback = pc.match_substring_regex(words, f"[^{PLAIN_CHARACTERS}]")
        use_fallback = pc.or_(
            use_fallback, pc.greater(pc.binary_length(words), _MAX_PLAIN_WORD_LENGTH)
        )
        for token in self._added:
            use_fallback = pc.or_(
                use_fallback, pc.match_substring(words, token, ignore_case=True)
            )
        normalised = pc.utf8_lower(pc.if_else(use_fallback, "", words))
        pretokens = split_words(
            pc.replace_substring_regex(normalised, _WORD_PATTERN, r"\0 ")
        )
        ids = concat_binary_segments(
            self._merges.encode(pretokens.vocabulary).take(pretokens.codes),
            pretokens.offsets,
        )
        return pc.replace_with_mask(
            ids, use_fallback, self._encode_any(words.filter(use_fallback))
        )

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        packed_ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed_ids += [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
        return pa.array(packed_ids, pa.binary())
