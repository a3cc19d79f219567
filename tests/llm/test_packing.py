"""Tests for sequence packing: chunking, capacity limits and packing efficiency."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reachwise.llm import queries
from reachwise.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from reachwise.llm.tokens import tokenizer_path
from tests.llm import support
from tests.llm.support import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

CHUNK_COLUMNS = ("doc_id", "piece", "start", "length")


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def expected_chunks(rows, tokenizer_file, max_tokens):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for start in range(0, len(token_ids), max_tokens):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, start // max_tokens, start, len(chunk), chunk.tobytes()


def validate_sequences(packed_df, capacity):
    """Validate offsets and capacity limits, then return the chunk lengths of each sequence."""
    sequences = defaultdict(list)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements_df.collect()):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        attention_cost = sum(length**2 for length in lengths)
        assert (
            len(lengths) == 1
            or attention_cost <= capacity.attention * capacity.tokens**2
        )
    return list(sequences.values())


def test_sample_corpus_packing_is_near_optimal(spark, sample, tokenizer_file):
    packed_df = queries.packed_pieces(spark, sample.folder)
    expected = list(
        expected_chunks(support.load_sample_documents(sample), tokenizer_file, 2048)
    )
    checksums = sort_null_safe(
        (*chunk, zlib.crc32(token_bytes)) for *chunk, token_bytes in expected
    )
    assert collect_sorted_tuples(packed_df, *CHUNK_COLUMNS, "ids_crc32") == checksums
    min_sequences = -(-sum(chunk[3] for chunk in expected) // 2048)
    assert len(validate_sequences(packed_df, SequenceCapacity())) <= min_sequences + 1


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, documents=3),
        SequenceCapacity(64, attention=0.3),
    ],
)
def test_respects_capacity_limits_with_small_pools_and_edge_case_rows(
    spark, tokenizer_file, capacity
):
    rows = [(n, generate_text(n, random.Random(n).randrange(30))) for n in range(300)]
    rows += [
        *make_edge_case_rows(),
        (1000, "a " * 63),
        (1001, "a " * 64),
        *[(None, "same")] * 200,
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file, capacity, pool_documents=20
    )
    assert collect_sorted_tuples(packed_df, *CHUNK_COLUMNS, "ids") == sort_null_safe(
        expected_chunks(rows, tokenizer_file, 64)
    )
    validate_sequences(packed_df, capacity)


def test_residual_norm_uses_all_three_capacity_weights():
    def get_last_placement(weights):
        sequences = OpenSequences(
            SequenceCapacity(20, documents=4, weights=weights), most=4
        )
        return [sequences.place(length) for length in (18, 6, 5, 4, 1)][-1]

    assert get_last_placement((1, 0, 0)) == (0, 18)
    assert get_last_placement((0, 1, 0)) == (1, 15)
    assert get_last_placement((0, 0, 1)) == (0, 18)


def test_sequences_contain_their_chunks_regardless_of_partitioning(
    spark, tokenizer_file
):
    corpus_df = documents(spark, [(n, generate_text(n, n % 40)) for n in range(120)])
    packed_df, repacked_df = (
        pack_documents(
            corpus_df.repartition(num_partitions),
            tokenizer_file,
            SequenceCapacity(50),
            pool_documents=50,
        )
        for num_partitions in (1, 6)
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(repacked_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).count() == 0
