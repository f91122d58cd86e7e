"""Tests that batched tokenization, hashing and aggregation match per-text results."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, strategies
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_text_strategy, values, tokenize_words
from tillmark.llm.ragged import RaggedArray, split_row_ranges, lengths_to_offsets
from tillmark.llm.tasks import map_texts, get_top_terms, count_terms
from tillmark.llm.words import build_shingle_sets, split_words


@given(
    strategies.lists(
        strategies.none() | edge_case_text_strategy, min_size=1, max_size=6
    )
)
def test_split_words_matches_regex_tokenizer_on_sliced_batch(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:])
    assert words.as_binary().to_pylist() == [
        word.encode() for text in texts for word in tokenize_words(text)
    ]
    assert np.diff(words.offsets).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]


def test_word_hash_uses_every_byte_and_ignores_surrounding_text():
    distinct = [
        "a" * length + suffix for length in range(1, 70) for suffix in ("", "\0", "b")
    ]
    hashes = split_words(
        pa.array([" ".join(distinct), "\n".join(reversed(distinct))])
    ).hashes()
    forward, backward = hashes.rows()
    assert (
        len(set(forward)) == len(distinct)
        and forward.tolist() == backward.tolist()[::-1]
    )


def test_shingles_respect_text_boundaries_and_short_texts_yield_one_shingle():
    texts = ["a b", "", "b a", "a b a b a b a", "a b", "a b a"]
    shingle_sets = [
        set(row)
        for row in build_shingle_sets(split_words(pa.array(texts)).hashes(), 3).rows()
    ]
    assert list(map(len, shingle_sets)) == [1, 0, 1, 2, 1, 1]
    assert (
        shingle_sets[0] == shingle_sets[4] != shingle_sets[2]
        and shingle_sets[5] < shingle_sets[3]
    )


def test_row_ranges_cover_all_rows_and_split_after_oversized_row():
    assert list(split_row_ranges(lengths_to_offsets([4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 5),
    ]
    assert list(split_row_ranges(lengths_to_offsets([]), 10)) == []


def test_ragged_array_sums_and_counts_handle_empty_rows():
    ragged = RaggedArray(np.array([5, 1, 5, 5]), lengths_to_offsets([0, 3, 0, 1, 0]))
    distinct, counts = ragged.counted()
    assert ragged.sums().tolist() == [0, 11, 0, 5, 0]
    assert distinct.as_lists().to_pylist() == [[], [1, 5], [], [5], []]
    assert counts.tolist() == [1, 2, 1]


def test_term_counts_and_top_terms_aggregate_across_rows(spark):
    texts = ["c c b", None, "a b d", "c e", "d"]
    counts = count_terms(
        documents(spark, texts), lambda batch: split_words(batch).as_binary(), "binary"
    )
    expected = Counter(word.encode() for text in texts for word in tokenize_words(text))
    assert dict(values(counts, "term", "count")) == expected
    assert get_top_terms(counts, 2)["term"].to_pylist() == [b"c", b"b"]


def test_map_texts_overwrites_passthrough_columns_and_replaces_invalid_utf8(spark):
    docs = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text"), F.lit(7).alias("N")
    )
    result = map_texts(docs, lambda texts: [texts], "n string", carry=["N"])
    assert result.columns == ["n"] and values(result, "n") == [("a�",)]
