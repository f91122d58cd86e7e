"""Tests that packing preserves all token ids, bins by size class and pads little, on synthetic texts."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, strategies

from tests.helpers import get_physical_plan
from tests.llm.corpora import HUGE_TEXT, documents, make_edge_case_rows, values
from tillmark.llm.harmonic_packing import (
    HarmonicPacker,
    Piece,
    pack_harmonic_bins,
    split_into_piece_lengths,
)
from tillmark.llm.ragged import RaggedArray

END, PAD = 256, 257


def make_byte_packer(**settings):
    """Create a packer that treats each byte as a token."""
    return HarmonicPacker(RaggedArray.of_bytes, END, **settings)


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_valid_packing(pieces_df, rows, capacity):
    """Assert that the pieces fit their sequences and exactly cover the rows; return the fill ratio."""
    ids_by_start = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, doc_id, start, length, doc_tokens, ids in values(
        pieces_df,
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    ):
        assert (
            offset == sequence_lengths[sequence_id]
            and 0 < length == len(ids) // 4 <= capacity - offset
        )
        sequence_lengths[sequence_id] += length
        ids_by_start[doc_id, doc_tokens, start].append(ids)
    for doc_id, text in rows:
        expected, byte_offset = (
            np.append(list((text or "").encode()), END).astype("<u4").tobytes(),
            0,
        )
        while byte_offset < len(expected):
            candidates = ids_by_start[doc_id, len(expected) // 4, byte_offset // 4]
            ids = next(
                piece for piece in candidates if expected.startswith(piece, byte_offset)
            )
            candidates.remove(ids)
            byte_offset += len(ids)
    assert not any(ids_by_start.values())
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@pytest.fixture(scope="module")
def texts():
    rng = Random(4)
    return [rng.randbytes(int(rng.lognormvariate(4, 1.2))).hex() for _ in range(3000)]


@given(
    strategies.integers(1, 9000), strategies.integers(1, 2048), strategies.floats(0, 1)
)
def test_piece_lengths_cover_document_with_bounded_padding(
    num_tokens, capacity, tolerance
):
    *heads, tail = split_into_piece_lengths(num_tokens, capacity, tolerance)
    assert sum(heads) + tail == num_tokens
    assert all(length == capacity // (capacity // length) for length in heads)
    assert capacity / (capacity // tail) - tail <= tolerance * num_tokens
    assert len(list(split_into_piece_lengths(num_tokens, capacity, 1))) == -(
        -num_tokens // capacity
    )


def test_size_class_bins_close_at_fixed_count_and_partial_bins_are_repacked():
    lengths = [5, 4, 7, 6, 4, 3, 4, 5, 4, 2]
    pieces = [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    assert [
        [(piece.doc_id, piece.length) for piece in sequence]
        for sequence in pack_harmonic_bins(pieces, 12)
    ] == [
        [(2, 7)],
        [(0, 5), (3, 6)],
        [(1, 4), (4, 4), (6, 4)],
        [(7, 5), (8, 4), (5, 3)],
        [(9, 2)],
    ]


def test_higher_tolerance_gives_fewer_splits_and_more_padding(spark, texts):
    docs = documents(spark, texts)
    tight_df, loose_df = (
        make_byte_packer(capacity=512, tolerance=tolerance).pieces(docs)
        for tolerance in (0.03, 1)
    )
    assert assert_valid_packing(tight_df, enumerate(texts), 512) > 0.97
    assert 0.6 < assert_valid_packing(loose_df, enumerate(texts), 512) < 0.95
    assert loose_df.count() < 1.3 * len(texts) < tight_df.count()


def test_edge_case_rows_are_fully_packed_without_shuffle(spark, unruly):
    docs = unruly.unionByName(
        documents(spark, [HUGE_TEXT], [70]), allowMissingColumns=True
    )
    pieces_df = make_byte_packer().pieces(docs)
    assert "Exchange" not in get_physical_plan(pieces_df)
    assert_valid_packing(pieces_df, [*make_edge_case_rows(), (70, HUGE_TEXT)], 2048)


def test_empty_input_gives_empty_output(no_documents):
    assert (
        make_byte_packer().pieces(no_documents).isEmpty()
        and make_byte_packer().sequences(no_documents).isEmpty()
    )


def test_packing_with_lanes_is_independent_of_input_partitioning(spark, texts):
    docs = documents(spark, texts)
    packer = make_byte_packer(capacity=512, lanes=5)
    assert values(packer.pieces(docs), "*") == values(
        packer.pieces(docs.repartition(11)), "*"
    )
    assert_valid_packing(packer.pieces(docs), enumerate(texts), 512)


def test_sequences_concatenate_pieces_and_pad_unless_length_is_power_of_two(
    spark, texts
):
    docs = documents(spark, texts)
    packer = make_byte_packer(capacity=100, tolerance=1)
    ids_by_sequence = defaultdict(list)
    for sequence_id, _, ids in values(
        packer.pieces(docs), "sequence_id", "offset", "ids"
    ):
        ids_by_sequence[sequence_id] += unpack_ids(ids)
    for sequence_id, num_tokens, pieces, ids in packer.sequences(docs, PAD).collect():
        expected_ids = ids_by_sequence.pop(sequence_id)
        assert num_tokens == len(expected_ids) == sum(piece.length for piece in pieces)
        assert unpack_ids(ids) == expected_ids + [PAD] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )
    assert not ids_by_sequence
    for text, length in [("abc", 4), ("abcd", 100)]:
        assert len(packer.sequences(documents(spark, [text])).first().ids) == 4 * length
