"""Test that BPE encoding and decoding match the tokenizers library for any lexicon."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.corpora import (
    sort_nulls_last,
    edge_case_text_strategy,
    make_edge_case_rows,
    values,
)
from tillmark.llm.bpe import BpeCodec, compile_lexicon, encode_texts
from tillmark.llm.merges import MergeRules
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.transducer import Transducer, compile_transducer
from tillmark.llm.word_encoder import read_tokenizer

short_word_strategy = strategies.text("abc", max_size=4).map(str.encode)


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def write_and_load_transducer(content):
        path = tmp_path_factory.mktemp("lexicon") / "stored"
        path.write_bytes(content)
        return Transducer(str(path))

    return write_and_load_transducer


@given(
    strategies.dictionaries(
        short_word_strategy, strategies.lists(strategies.integers(0, 2), max_size=3)
    ),
    strategies.lists(short_word_strategy),
)
def test_transducer_lookup_matches_dictionary(mapped, entries, extra_words):
    words = [*entries, *extra_words]
    lookup_keys = RaggedArray.of_bytes(pa.array(words, pa.binary()))
    found, ids = mapped(compile_transducer(entries)).look_up(lookup_keys)
    assert found.tolist() == [word in entries for word in words]
    assert ids.as_lists().to_pylist() == [entries.get(word, []) for word in words]


def test_common_suffixes_share_states(mapped):
    entries = {
        bytes([stem]) + suffix: [stem, i]
        for stem in range(200)
        for i, suffix in enumerate([b"ing", b"ed"])
    }
    # States: initial; after the stem, "i", "in" and "e"; after either suffix; and final.
    assert mapped(compile_transducer(entries)).state_count == 7


@pytest.mark.parametrize(
    "words", [[], [b" the", b"the", b"'s", b" ", b"ll", b"."]], ids=len
)
def test_token_ids_match_reference_tokenizer(tokenizer_json, library, mapped, words):
    rules = MergeRules(tokenizer_json)
    lexicon = mapped(compile_lexicon(pa.array(words, pa.binary()), rules))
    long_word_strategy = strategies.text("aeinrst", min_size=40, max_size=200)

    @settings(max_examples=300)
    @given(strategies.lists(edge_case_text_strategy | long_word_strategy, max_size=8))
    def assert_ids_match(texts):
        ids = (
            encode_texts(pa.array(texts, pa.string()), rules, lexicon)
            .as_lists()
            .to_pylist()
        )
        assert ids == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_edge_case_rows_round_trip_packed_and_unpacked(unruly, tokenizer_json, library):
    codec = BpeCodec.for_corpus(unruly, tokenizer_json, lexicon_words=100)
    expected = sort_nulls_last(
        (doc_id, text or "", library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in make_edge_case_rows()
    )
    unpacked_df = codec.decode(codec.encode(unruly, carry=unruly.columns))
    assert values(unpacked_df, "doc_id", "text", "ids") == expected
    packed_rows = values(
        codec.decode(codec.encode(unruly, packed=True)), "doc_id", "text", "ids"
    )
    assert packed_rows == [
        (doc_id, text, np.array(ids, "<u4").tobytes()) for doc_id, text, ids in expected
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, no_documents, tokenizer_json, library
):
    codec = BpeCodec.for_corpus(no_documents, tokenizer_json)
    rng = np.random.default_rng(0)
    assert codec.encode(no_documents).isEmpty()
    rows = [*rng.integers(94, 260, (300, 6)).tolist(), [50256, 99_999, 13], [], None]
    ids = pa.array(rows, pa.list_(pa.int32()))
    encoded_df = spark.createDataFrame(pa.table({"at": range(len(rows)), "ids": ids}))
    assert values(codec.decode(encoded_df), "at", "text") == [
        (i, library.decode(row or [], skip_special_tokens=False))
        for i, row in enumerate(rows)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules(read_tokenizer("word_bpe_49k.json"))
