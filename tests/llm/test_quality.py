"""Tests that likelihood ratios separate prose from noise in importance sampling and quality rules."""

import math
import re
import string
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    sort_nulls_last,
    generate_words,
    spark_xxhash64,
    make_edge_case_rows,
    values,
    tokenize_words,
)
from tillmark.llm.importance import gumbel_noise, importance_sample
from tillmark.llm.ngram_ratio import NgramRatio
from tillmark.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    compute_text_counts,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RNG = Random(6)
# Every third text is synthetic noise, generated by joining words with symbols.
TEXTS = [
    (" " if i % 3 else " | ").join(generate_words(RNG, 80, vocabulary=300))
    for i in range(300)
]


def plain_counts(text):
    words = tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS)


@pytest.fixture(scope="module")
def model(docs):
    return NgramRatio.fit(docs.where("doc_id % 3 = 1"), docs)


@settings(max_examples=300)
@given(strategies.lists(strategies.text("aé|  \n\n\r\x1c ", max_size=60), max_size=5))
def test_text_counts_match_reference_implementation(texts):
    counts = zip(*compute_text_counts(pa.array(texts, pa.string())), strict=True)
    assert list(counts) == list(map(plain_counts, texts))


def test_log_weights_match_worked_example(spark):
    # The target n-grams are a, b and "a b"; the raw corpus also has c (twice) and "c c".
    model = NgramRatio.fit(
        documents(spark, ["a b"]), documents(spark, ["a b", "c c"]), smoothing=1
    )
    feature_counts, log_weights = model.weigh(pa.array(["a b", "c", "unseen", ""]))
    assert feature_counts.tolist() == [3, 1, 1, 0]
    assert log_weights == pytest.approx([3 * math.log(2 / 1.5), math.log(1 / 2), 0, 0])


def test_importance_sample_and_quality_rules_match_reference_implementation(spark):
    def extract_ngrams(text):
        punctuation = re.escape(string.punctuation)
        words = re.findall(rf"[{punctuation}]+|[^{punctuation}\s]+", text)
        return [*words, *pairwise(words)]

    rng = Random(1)
    texts = [
        "".join(
            word + rng.choices([" ", "|"], [9, i % 4 * 5])[0]
            for word in generate_words(rng, 55, 9)
        )
        for i in range(40)
    ]
    target_counts, raw_counts = (
        Counter(ngram for text in texts[::step] for ngram in extract_ngrams(text))
        for step in (4, 1)
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log((target_counts[ngram] + 16) / (raw_counts[ngram] * scale + 16))
            for ngram in extract_ngrams(text)
        ]
        for text in texts
    ]
    uniform = [
        spark_xxhash64("iqs", 0, *row) % 2**64 / 2**64 for row in enumerate(texts)
    ]
    ranked_ids = sorted(
        range(40), key=lambda i: math.log(-math.log(uniform[i])) - sum(log_ratios[i])
    )

    docs = documents(spark, texts)
    model = NgramRatio.fit(docs.where("doc_id % 4 = 0"), docs)
    assert values(
        importance_sample(docs, model, 15), "draw", "doc_id", "log_weight", "kept"
    ) == [
        (draw, doc_id, pytest.approx(sum(log_ratios[doc_id])), draw <= 15)
        for draw, doc_id in enumerate(ranked_ids, 1)
    ]
    quality_df = apply_quality_rules(
        docs, model, QualityThresholds(min_words=1, min_log_ratio=-0.5)
    )
    results = values(quality_df, "doc_id", "log_ratio", "kept")
    assert results == [
        (doc_id, pytest.approx(np.mean(ratios)), np.mean(ratios) >= -0.5)
        for doc_id, ratios in enumerate(log_ratios)
    ]
    assert 10 <= sum(kept for *_, kept in results) < 40


def test_gumbel_max_samples_in_proportion_to_weight(spark):
    draws_df = spark.range(30_000).select(
        "id", F.explode(F.lit([1, 3, 6])).alias("weight")
    )
    priority = F.log("weight") + gumbel_noise("id", "weight")
    selected_df = draws_df.groupBy("id").agg(
        F.max_by("weight", priority).alias("winner")
    )
    frequencies = [
        count / 30_000
        for _, count in values(selected_df.groupBy("winner").count(), "*")
    ]
    assert frequencies == pytest.approx([0.1, 0.3, 0.6], abs=0.01)


def test_importance_sample_ranks_held_out_prose_above_noise(docs, model, spread_out):
    sampled_rows = values(importance_sample(docs, model, 200), "draw", "doc_id", "kept")
    assert [draw for draw, _, _ in sampled_rows] == list(range(1, 301))
    assert all(kept == bool(doc_id % 3) for _, doc_id, kept in sampled_rows)
    resampled_df = importance_sample(docs.repartition(7), model, 200)
    assert values(resampled_df, "draw", "doc_id", "kept") == sampled_rows


def test_quality_rules_keep_held_out_prose_and_reject_noise(docs, model):
    results = values(apply_quality_rules(docs, model), "doc_id", "base_failed", "kept")
    assert results == [(doc_id, False, bool(doc_id % 3)) for doc_id in range(300)]


def test_word_count_and_repetition_threshold_boundaries(spark):
    unique_words = [f"u{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["again"] * 25,
        unique_words[:24] + ["again"] * 26,
    ]
    docs = documents(spark, list(map(" ".join, texts)))
    neutral_model = NgramRatio(np.zeros(8))
    results = values(apply_quality_rules(docs, neutral_model), "doc_id", "kept")
    assert [kept for _, kept in results] == [False, True, True, False]


def test_all_edge_case_rows_are_scored_and_results_overwrite_conflicting_columns(
    unruly, model
):
    quality_df = apply_quality_rules(unruly, model, carry=unruly.columns)
    expected = sort_nulls_last(
        (doc_id, *plain_counts(text or "")) for doc_id, text in make_edge_case_rows()
    )
    assert values(quality_df, "doc_id", *COUNT_COLUMNS) == expected
    sampled_df = importance_sample(unruly, model, 5, carry=unruly.columns)
    assert Counter(values(sampled_df, "kept")) == {
        (True,): 5,
        (False,): len(expected) - 5,
    }
    assert set(unruly.columns) == set(sampled_df.columns) & set(quality_df.columns)


def test_empty_corpus_gives_zero_log_ratios_and_empty_output(no_documents):
    model = NgramRatio.fit(no_documents, no_documents)
    assert not model.log_ratios.any()
    assert apply_quality_rules(no_documents, model).isEmpty()
    assert importance_sample(no_documents, model, 3).isEmpty()
