"""Tests that the masked-word model is normalized and learns from both left and right context."""

import math
import string
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    sort_nulls_last,
    generate_words,
    make_edge_case_rows,
    values,
    tokenize_words,
)
from tillmark.llm.pseudo_likelihood import MaskedWordModel, ModelSettings
from tillmark.llm.window_network import NetworkShape, WindowNetwork

SHAPE = NetworkShape(positions=2, inputs=5, hidden=3, fan=4)
WORD_PAIRS = [(f"open{i}", f"close{i}") for i in range(20)]


def generate_paired_text(rng):
    """Generate a text of open/close word pairs, where either word of a pair predicts the other."""
    return " ".join(word for pair in rng.choices(WORD_PAIRS, k=40) for word in pair)


@pytest.fixture
def network():
    size = len(WindowNetwork(SHAPE).parameters)
    return WindowNetwork(SHAPE, np.random.default_rng(0).normal(0, 0.7, size))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    docs = documents(spark, [generate_paired_text(rng) for _ in range(900)])
    return MaskedWordModel.fit(docs, ModelSettings(batch_words=128))


def test_probabilities_for_a_context_sum_to_one(network):
    contexts = np.repeat([[1], [4]], 16, axis=1)
    assert np.exp(
        network.log_probabilities(contexts, np.arange(16))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    examples = rng.integers(5, size=(2, 30)), rng.integers(12, size=30)

    def compute_loss(delta):
        return (
            -WindowNetwork(SHAPE, network.parameters + delta)
            .log_probabilities(*examples)
            .sum()
        )

    steps = 0.01 * np.eye(len(network.parameters))
    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02 for step in steps
    ]
    assert network.gradient(*examples) == pytest.approx(numerical_gradient, abs=0.01)


def test_held_out_words_are_predicted_from_left_and_right_context(model):
    log_probs = model.word_log_probabilities(
        pa.array([generate_paired_text(Random(99))])
    ).values
    unigram_log_prob = -math.log(2 * len(WORD_PAIRS))
    assert min(log_probs[::2].mean(), log_probs[1::2].mean()) > unigram_log_prob / 10


def test_shuffled_and_out_of_vocabulary_texts_have_higher_perplexity(spark, model):
    rng = Random(5)
    fluent_text = generate_paired_text(rng)
    texts = [
        fluent_text,
        " ".join(rng.sample(fluent_text.split(), 80)),
        "never seen at all",
    ]
    scores = values(model.score(documents(spark, texts)), "doc_id", "pseudo_perplexity")
    assert scores[0][1] < 1.5 < 40 < scores[1][1] < scores[2][1] < math.inf


def test_every_word_is_scored_without_context_leaking_across_documents(unruly, model):
    scored_df = model.score(unruly)
    expected = sort_nulls_last(
        (
            doc_id,
            len(tokenize_words(text)),
            model.word_log_probabilities(pa.array([text or ""])).sums()[0],
        )
        for doc_id, text in make_edge_case_rows()
    )
    assert values(scored_df, "doc_id", "n_tokens", "pseudo_log_likelihood") == [
        (doc_id, count, pytest.approx(score, rel=1e-5))
        for doc_id, count, score in expected
    ]
    assert set(values(scored_df.where("n_tokens = 0"), "pseudo_perplexity")) == {
        (None,)
    }


def test_scores_match_word_by_word_forward_pass(spark):
    # Every word has a distinct count, so ranks do not depend on tie-breaking.
    rng = Random(1)
    vocab = [f"{'wXq'[i % 3]}{i}{'.' * (i % 5 == 0)}" for i in range(150)]
    counts = Counter({word: 150 - rank for rank, word in enumerate(vocab)})
    words = rng.sample(list(counts.elements()), counts.total())
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    settings = ModelSettings(embedded=135, vocabulary=140, batch_words=512)
    model = MaskedWordModel.fit(documents(spark, texts), settings)

    def get_spelling_class(word):
        prefix_hash = (7 * ord(word[0]) + ord(word[1])) % 32
        return (
            64 * word[0].isupper() + 32 * (word[-1] in string.punctuation) + prefix_hash
        )

    def encode_word(word, vocab_size):
        return (
            128 + vocab.index(word)
            if word in vocab[:vocab_size]
            else get_spelling_class(word)
        )

    def log_softmax(node, hidden, target):
        logits = model.network.weights[node] @ hidden + model.network.biases[node, :, 0]
        return logits[target] - math.log(sum(map(math.exp, logits)))

    def compute_log_likelihood(text):
        total, pad_id = 0.0, 128 + 135
        input_ids = [
            pad_id,
            pad_id,
            *(encode_word(word, 135) for word in text.split()),
            pad_id,
            pad_id,
        ]
        for i, word in enumerate(text.split()):
            context = enumerate(input_ids[i : i + 2] + input_ids[i + 3 : i + 5])
            hidden = np.tanh(
                sum(
                    model.network.embeddings[pos * (pad_id + 1) + word_id]
                    for pos, word_id in context
                )
            )
            group, member = divmod(encode_word(word, 128), 16)
            total += log_softmax(16, hidden, group) + log_softmax(group, hidden, member)
            if word not in vocab[:128]:
                class_count = sum(
                    counts[w]
                    for w in vocab[128:]
                    if get_spelling_class(w) == get_spelling_class(word)
                )
                total += math.log(max(counts[word], 1) / (class_count + 1))
        return total

    eval_texts = [*texts[:5], " ".join([*vocab[120:], "unheard", "Of!"])]
    scores = values(
        model.score(documents(spark, eval_texts)), "doc_id", "pseudo_log_likelihood"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(compute_log_likelihood, eval_texts)), rel=1e-4
    )


def test_weights_and_scores_are_independent_of_input_partitioning(spark):
    rng = Random(2)
    settings = ModelSettings(shard_words=3000, folds=2, batch_words=256)
    docs = documents(spark, [generate_paired_text(rng) for _ in range(300)])
    coarse_model, fine_model = (
        MaskedWordModel.fit(docs.repartition(count), settings) for count in (4, 48)
    )
    assert np.array_equal(
        coarse_model.network.parameters, fine_model.network.parameters
    )
    scores = values(coarse_model.score(docs.repartition(4)), "*"), values(
        fine_model.score(docs), "*"
    )
    assert np.allclose(*scores, rtol=1e-6)


def test_passthrough_columns_may_reuse_internal_column_names(spark, model):
    names = "_number", "_gain", "_terms", "_0", "a.b", "n_tokens"
    docs = documents(spark, ["some words"], **{name: [name] for name in names})
    scored_row = model.score(docs, carry=docs.columns).first()
    assert scored_row[:8] == (0, "some words", *names[:-1], 2)


def test_models_fit_on_edge_case_or_empty_corpus_give_finite_scores(
    unruly, no_documents
):
    for corpus in (unruly, no_documents):
        model = MaskedWordModel.fit(corpus, ModelSettings(vocabulary=50, folds=1))
        scores = values(model.score(unruly), "pseudo_log_likelihood")
        assert all(-math.inf < score <= 0 for (score,) in scores)
    assert model.score(no_documents).isEmpty()


def test_scores_are_independent_of_in_memory_vocabulary_size(spark, unruly, spread_out):
    rng = Random(4)
    texts = [" ".join(generate_words(rng, 200, 2000)) for _ in range(30)]
    docs = documents(spark, texts, [None, 7, 7] * 10)
    eval_df = docs.union(docs).union(unruly.select("doc_id", "text"))

    def fit_and_score(vocab_size):
        settings = ModelSettings(embedded=128, vocabulary=vocab_size, folds=1)
        scored_df = MaskedWordModel.fit(docs, settings).score(eval_df)
        return values(scored_df, "doc_id", "n_tokens", "pseudo_log_likelihood")

    assert fit_and_score(200) == [
        (*row, pytest.approx(score, rel=1e-8)) for *row, score in fit_and_score(5000)
    ]


def test_rare_word_probability_is_proportional_to_frequency(spark):
    common_text = " ".join(f"w{i}" for i in range(128))
    docs = documents(spark, [common_text] * 6 + ["rare1 " * 5 + "rare2"])
    model = MaskedWordModel.fit(
        docs, ModelSettings(embedded=128, vocabulary=128, folds=1)
    )
    texts = ["rare1", "rare2"]
    scores = dict(
        values(model.score(documents(spark, texts)), "doc_id", "pseudo_log_likelihood")
    )
    assert scores[0] - scores[1] == pytest.approx(math.log(5))
    word_log_probs = model.word_log_probabilities(pa.array(texts)).values
    assert word_log_probs == pytest.approx([scores[0], scores[1]])
