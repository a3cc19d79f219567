"""Byte-level BPE encoding and decoding that splits text at boundaries no merge can cross.

No merge can join two bytes that are never adjacent in a vocabulary token, so a text can be split
between them without changing its token ids. These splits, together with the tokenizer's word
boundaries, produce short fragments that repeat often. Each distinct fragment is encoded once,
independently, and the token ids are concatenated.
"""

import json
import re
import sys
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, normalizers

from reachwise.errors import InputError
from reachwise.llm import batches
from reachwise.llm.merges import ID_TYPE, BpeMerges, token_bytes

# Contraction suffixes that byte-level tokenizers split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class ByteLevelBpe:
    """Column functions for a tokenizer file that match the output of the ``tokenizers`` library.

    A sequence of token ids is stored as one binary value of little-endian 32-bit integers. Rows are
    processed independently, without a shuffle. Only the driver needs the file, and its truncation
    and padding settings are ignored.

    Raises:
        InputError: If the file does not define a plain byte-level BPE tokenizer.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        _require_byte_level(json.loads(tokenizer_json))
        codec_args = tokenizer_json, character_kinds()
        self._codec = batches.cache_per_worker(
            spark, codec_args, lambda args: Codec(*args)
        )

    def encode(self, text: Column) -> Column:
        """Encode each full text as token ids, recognising special tokens. Null yields no ids."""
        get_codec = self._codec
        return batches.map_texts(
            lambda texts: get_codec().encode(texts), "binary", text
        )

    def decode(self, ids: Column) -> Column:
        """Decode each sequence of token ids to text, including special tokens.

        Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        get_codec = self._codec
        ids = coalesce(ids, lit(b""))
        return batches.map_values(
            lambda values: get_codec().decode(values), "string", ids
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct of each text's token ``ids`` and the ``text`` they decode to.

        This uses one Python worker per task, while chaining :meth:`encode` and :meth:`decode`
        uses two.
        """
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "text"]
            )

        return batches.map_texts(encode_and_decode, "ids binary, text string", text)


class Codec:
    """Executor-side byte-level BPE encoder and decoder for Arrow arrays."""

    def __init__(self, tokenizer_json: str, char_classes: np.ndarray):
        config = json.loads(tokenizer_json)
        self._merges = BpeMerges(config["model"])
        self._kinds = char_classes
        id_to_bytes = {
            id_: token_bytes(token) for token, id_ in config["model"]["vocab"].items()
        }
        byte_pairs = {
            a << 8 | b for token in id_to_bytes.values() for a, b in pairwise(token)
        }
        self._is_forced = np.isin(np.arange(2**16), list(byte_pairs), invert=True)

        specials = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        longest_first = sorted(specials.values(), key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._special_texts = pa.array(specials.values(), pa.binary())
        self._special_ids = pa.array(
            [id_.to_bytes(4, "little") for id_ in specials], pa.binary()
        )
        id_to_bytes |= specials
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids."""
        fragments, offsets = self.fragments(texts)
        encoded = fragments.dictionary_encode()
        special_ids = self._special_ids.take(
            pc.index_in(encoded.dictionary, self._special_texts)
        )
        ids = pc.coalesce(special_ids, self._merges.encode(encoded.dictionary))
        return batches.concat_binary_segments(ids.take(encoded.indices), offsets)

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of fragments, and return it with each text's offset."""
        data, offsets = batches.get_bytes_and_offsets(texts)
        raw = data.tobytes()
        special_spans = [
            match.span()
            for start, stop in pairwise(offsets.tolist())
            for match in self._special_pattern.finditer(raw, start, stop)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
        is_char_start = np.append(data & 0xC0 != 0x80, False)
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        is_boundary[is_char_start] = self._word_starts(
            code_points, is_boundary[is_char_start]
        )
        is_boundary[1:-1] |= self._is_forced[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        boundaries = np.flatnonzero(is_boundary)
        return batches.binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text."""
        data, offsets = batches.get_bytes_and_offsets(sequences)
        ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        texts = batches.concat_binary_segments(
            self._spellings.take(ids), offsets // ID_TYPE.itemsize
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.to_pylist()], pa.string()
        )

    def _word_starts(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Mark word starts. A word is a run of one character class with an optional space first."""
        char_classes = self._kinds[code_points]
        is_word_start = np.append(is_text_start, True)
        is_class_change = (char_classes[:-1] != char_classes[1:]) & ~is_text_start[1:]
        is_word_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
        is_word_start[:-2] |= is_class_change & (char_classes[:-1] == _SPACE)
        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            pos = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                pos = pos[
                    (code_points[pos + offset] == ord(letter))
                    & ~is_text_start[pos + offset]
                ]
            is_word_start[pos + 1], is_word_start[pos + 1 + len(suffix)] = False, True
        return is_word_start[:-1]


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class, using the Unicode tables of ``tokenizers``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", errors="ignore")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, exclude_regex in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_regex), "").normalize_str(all_chars)
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["model"].get("end_of_word_suffix")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise InputError("the tokenizer is not a plain byte-level BPE")
