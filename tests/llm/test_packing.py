import math
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from dealcast.llm import queries
from dealcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_sequences,
)
from dealcast.llm.tokenizing import load_encoder
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    tokenizer_path,
    tokenize_full_text,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark, tokenizer_path("byte_bpe_50k"), end_id=2)


def expected_pieces(rows, chunk_size):
    for doc_id, text in rows:
        token_ids = tokenize_full_text("byte_bpe_50k", text, 2)
        ends = sorted(range(len(token_ids), 0, -chunk_size))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[start:end]


def validate_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return chunks by sequence ID."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        lengths = np.array([chunk.length for chunk in chunks])
        assert np.less_equal(
            [sum(lengths), len(lengths), lengths @ lengths], capacity.limits
        ).all()
    return sequences


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(100),
        SequenceCapacity(100, 4, 3000),
        SequenceCapacity(100, 9, 4000, (1, 3, 2)),
    ],
)
def test_best_fit_matches_brute_force(capacity):
    lengths = np.random.default_rng(1).integers(1, capacity.longest_piece + 1, 300)
    scale = np.array(capacity.weights) / capacity.limits
    remaining, expected = [], {}
    for chunk_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        required = np.array([lengths[chunk_index], 1, lengths[chunk_index] ** 2])
        candidates = [
            seq_id
            for seq_id, available in enumerate(remaining)
            if (available >= required).all()
        ]
        if not candidates:
            candidates, remaining = [len(remaining)], [
                *remaining,
                np.array(capacity.limits),
            ]
        best_id = min(
            candidates,
            key=lambda seq_id: round(scale @ (remaining[seq_id] - required), 12),
        )
        expected[chunk_index] = best_id, capacity.tokens - remaining[best_id][0]
        remaining[best_id] -= required
    assert list(zip(*pack_best_fit(lengths, capacity))) == [
        expected[n] for n in sorted(expected)
    ]


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="fits into no sequence"):
        pack_best_fit(np.array([11]), SequenceCapacity(100, attention=100))
    with pytest.raises(ValueError, match="room"):
        SequenceCapacity(documents=0)


def test_multi_block_packing_preserves_edge_case_rows(spark, encoder):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(60)),
        *[(77, "again")] * 700,
    ]
    capacity = SequenceCapacity(128, 12, 100**2)
    chunks_df = chunk_documents(documents(spark, rows), encoder, capacity)
    packed_df = pack_sequences(chunks_df, capacity, block_pieces=400)
    actual_df = packed_df.select("doc_id", "piece", "start", "length", "ids")
    assert_rows(actual_df, expected_pieces(rows, 100))
    sequences = validate_sequences(packed_df.collect(), capacity)
    expected = [
        (seq_id, sum((chunk.ids for chunk in chunks), []))
        for seq_id, chunks in sequences.items()
    ]
    assert_rows(assemble_sequences(packed_df).select("sequence_id", "ids"), expected)
    assert_rows(
        pack_sequences(chunks_df.repartition(5), capacity, block_pieces=400),
        packed_df.collect(),
    )


def test_empty_input_produces_no_chunks(spark, encoder):
    assert_rows(pack_sequences(chunk_documents(documents(spark, []), encoder)), [])


def test_query_preserves_tokens_and_packs_near_optimally(spark, small_data):
    result_df = queries.best_fit_packing(spark, small_data)
    chunks = list(
        expected_pieces(read_rows(small_data, "documents", "doc_id", "text"), 1024)
    )
    expected = [(*chunk[:4], crc32(np.array(chunk[4], "<u4"))) for chunk in chunks]
    assert_rows(result_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(chunk[3] for chunk in chunks) / 1024)
    assert (
        len(validate_sequences(result_df.collect(), SequenceCapacity()))
        <= 1.005 * min_sequences
    )
