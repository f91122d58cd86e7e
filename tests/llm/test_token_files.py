"""Tests that token files round-trip the exact ids produced by the tokenizers library."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from tests.llm.corpora import (
    sort_nulls_last,
    edge_case_text_strategy,
    make_edge_case_rows,
    values,
)
from tillmark.llm.patched_blocks import HEADER_DTYPE, decode_blocks, encode_blocks
from tillmark.llm.ragged import RaggedArray, lengths_to_offsets
from tillmark.llm.token_files import (
    TokenFile,
    read_token_files,
    write_token_files,
    write_token_stream,
)
from tillmark.llm.word_encoder import WordEncoder, read_tokenizer


@pytest.fixture(scope="module")
def word_tokenizer():
    return read_tokenizer("word_bpe_49k.json")


@given(
    strategies.integers(0, 700),
    strategies.integers(0, 32),
    strategies.sampled_from([0.1, 50, 95, 100]),
)
def test_blocks_round_trip(count, bits, percentile):
    rng = np.random.default_rng(count)
    ids = rng.integers(1 << bits, size=count) >> rng.integers(bits + 1, size=count)
    ids[rng.random(count) < 0.01] = 2**32 - 1
    assert (
        decode_blocks(encode_blocks(ids, percentile))[:count].tolist() == ids.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = 5000 + np.arange(128) % 8
    ids[77] = 5000 + (300 << 3)
    block = encode_blocks(ids).values
    assert block[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item() == (5000, 3, 1, 2)
    assert block[HEADER_DTYPE.itemsize + 3 * 16 :].tobytes() == bytes([77]) + (
        300
    ).to_bytes(2, "little")


def test_index_supports_range_reads_and_truncated_file_is_rejected():
    ids = np.arange(1000, dtype=np.uint32) ** 2
    stream = pa.BufferOutputStream()
    chunks = [
        (pa.array([7]), RaggedArray(part, lengths_to_offsets([len(part)])))
        for part in np.split(ids, [3])
    ]
    write_token_stream(stream, chunks, 90)
    content = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    for start, stop in [(0, 1000), (127, 129), (128, 256), (999, 1000), (256, 256)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_do_not_change_ids(name):
    encoder = WordEncoder(read_tokenizer(name), remembered_words=20)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(name))
    assert encoder.works_by_word == name.startswith("word")

    @given(strategies.lists(edge_case_text_strategy, max_size=10))
    def assert_matches_reference(texts):
        ids = encoder.encode(pa.array(texts, pa.string())).as_lists().to_pylist()
        assert ids == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


def test_edge_case_rows_are_read_back_in_order(
    spark, unruly, word_tokenizer, tmp_path, spread_out
):
    output_dir = tmp_path / "token files"
    reference_tokenizer = Tokenizer.from_str(word_tokenizer)
    write_token_files(
        unruly, output_dir, word_tokenizer, end_id=2, chunk_bytes=10, file_chunks=2
    )
    # Orphan files from abandoned Spark task attempts are not listed in the manifest.
    Path(output_dir, "part-0000000-00000-0.tokens").write_bytes(b"left over")

    rows = values(
        read_token_files(spark, output_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
        "file",
    )
    starts, doc_ids, lengths, packed_ids, files = zip(*rows, strict=True)
    expected = sort_nulls_last(
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in make_edge_case_rows()
    )
    token_ids = [np.frombuffer(buffer, "<u4").tolist() for buffer in packed_ids]
    assert sort_nulls_last(zip(doc_ids, token_ids, strict=True)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected] and len(set(files)) > 5
    assert list(lengths) == list(map(len, token_ids))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


def test_empty_output_is_readable_and_cannot_be_overwritten(
    spark, no_documents, word_tokenizer, tmp_path
):
    write_token_files(no_documents, tmp_path, word_tokenizer, end_id=2)
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, tmp_path, word_tokenizer, end_id=2)
