"""Test encoding and decoding against the ``tokenizers`` reference implementation."""

import hashlib
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from reachwise.errors import InputError
from reachwise.llm import queries
from reachwise.llm.bpe import ByteLevelBpe, Codec, character_kinds
from reachwise.llm.tokens import PLAIN_CHARACTERS, Encoder, tokenizer_path
from tests.llm import support
from tests.llm.support import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "'S",
        "l",
        "e",
        "s",
        "a",
        "aa",
        "A",
        "1",
        "22",
        ".",
        "!",
        "<",
        "|",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\ufeff",
    ),
    *("é", "e\u0301", "\u0301", "İ", "Σ", "ß", "ǅ", "я", "字", "😀", "²", "’"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>"),
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        st.text(),
    ),
    max_size=8,
)


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def read_tokenizer_definition(name):
    return Path(tokenizer_path(name)).read_text("utf-8")


@pytest.fixture(scope="module")
def byte_level():
    definition = read_tokenizer_definition(queries.BYTE_LEVEL_TOKENIZER)
    return Codec(definition, character_kinds()), Tokenizer.from_str(definition)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.BYTE_LEVEL_TOKENIZER]
)
def any_encoder(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@given(TEXTS)
@settings(max_examples=600, deadline=None)
def test_encode_matches_reference_and_round_trips(byte_level, texts):
    codec, tokenizer = byte_level
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(tokenizer, texts)
    assert codec.decode(ids).to_pylist() == texts


@given(st.lists(st.integers(0, 50_300), max_size=12))
@settings(max_examples=300, deadline=None)
def test_decode_matches_reference(byte_level, ids):
    codec, tokenizer = byte_level
    decoded = codec.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_long_words_are_split_at_forced_token_boundaries(byte_level):
    codec, tokenizer = byte_level
    texts = [
        "qzjxqzjx" * 5000,
        "a" * 100_001,
        "ACGT" * 9000,
        " " * 20_000 + "x",
        "字" * 9000,
    ]
    fragments, offsets = codec.fragments(pa.array(texts))
    assert (
        offsets[1] > 5000 and b"".join(fragments.to_pylist()) == "".join(texts).encode()
    )
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


@given(TEXTS)
@settings(max_examples=400, deadline=None)
def test_word_fast_path_matches_reference(any_encoder, texts):
    encoder, tokenizer = any_encoder
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(tokenizer, texts)


def test_fast_path_handles_all_plain_characters(any_encoder):
    encoder, tokenizer = any_encoder
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0x2100))))
    texts = [f"{c} a{c} {c}a 1{c}1 .{c}. {c}{c} '{c}" for c in plain_chars] + [
        "Long" * 50_000
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_sample_corpus_round_trip_is_lossless(spark, sample, byte_level):
    doc_ids, texts = zip(*support.load_sample_documents(sample))
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(raw).hexdigest() for raw in (ids, text.encode())),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(byte_level[1], texts)
        )
    ]
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, sample.folder)
    ) == sort_null_safe(expected)


def test_handles_edge_case_rows_and_empty_input(spark, byte_level):
    codec = ByteLevelBpe(spark, tokenizer_path(queries.BYTE_LEVEL_TOKENIZER))
    # Synthetic row containing invalid UTF-8.
    invalid_utf8_df = spark.range(1).select("id", lit(b"a\xffb").cast("string"))
    corpus = documents(spark, make_edge_case_rows(), clashing=False).union(
        invalid_utf8_df
    )
    encoded = corpus.withColumn("ids", codec.encode(col("text")))
    result = encoded.select("ids", codec.decode(col("ids")))
    texts = [text or "" for _, text in make_edge_case_rows()] + ["a\ufffdb"]
    assert collect_sorted_tuples(result) == sort_null_safe(
        zip(reference_token_ids(byte_level[1], texts), texts)
    )
    assert (
        documents(spark, []).select(codec.decode(codec.encode(col("text")))).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(InputError):
        ByteLevelBpe(spark, tokenizer_path(queries.PACKING_TOKENIZER))
