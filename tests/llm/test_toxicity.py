"""Tests that the toxicity classifier flags insults, not identity terms. All text is synthetic."""

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    sort_nulls_last,
    generate_words,
    make_edge_case_rows,
    values,
)
from tillmark.llm import toxicity
from tillmark.llm.documents import sample_labelled_texts
from tillmark.llm.identities import IdentitySwapper
from tillmark.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from tillmark.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, TrainingSettings
from tillmark.llm.words import hash_spans

NEUTRAL_MENTIONS = ["my gay neighbour bakes bread", "the Muslim students sang"]


def make_labels_df(spark, labels):
    df = documents(spark, [None if label is None else str(label) for label in labels])
    return df.select("doc_id", F.col("text").cast("int").alias("toxic"))


def score_texts(spark, model, texts):
    return [
        score
        for _, score in values(model.score(documents(spark, texts)), "doc_id", "score")
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which identity terms appear only in toxic examples."""
    rng = Random(2)
    labels = [int(i % 5 == 0) for i in range(800)]
    insults = [
        "nitwit",
        "dunce",
        "blockhead",
        "blockheads",
        "oaf",
        "lout",
        "boor",
        "twit",
        "dolt",
    ]
    texts = [
        " ".join(
            generate_words(rng, 20)
            + [rng.choice(["gay", "muslim"]), rng.choice(insults)] * label
        )
        for label in labels
    ]
    return documents(spark, texts), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def test_identity_swapper_replaces_only_whole_terms():
    swapper = IdentitySwapper([["red", "blue", "green"], ["reds", "blues"]], variants=2)
    assert sorted(swapper.counterfactuals("Red, bored reds!")) == [
        "blue, bored blues!",
        "green, bored blues!",
    ]
    assert swapper.counterfactuals("nobody is named") == []


def test_paired_logistic_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.3, (300, 6))
    pairs = rng.integers(-1, 2, (4, 6))
    labels = (rng.random(300) < sigmoid(dense @ [3, 2, 0, 0, -2, 1] - 2)).astype(int)
    examples, pair_diffs = (
        SparseMatrix(*m.nonzero(), m[m != 0], m.shape) for m in (dense, pairs)
    )
    weights, intercept = fit_paired_logistic(
        examples, labels, pair_diffs, 1, 0.5, 2, 1e-8
    )
    errors = sigmoid(dense @ weights + intercept) - labels
    gradient = dense.T @ errors + 1 + 0.5 * weights + 2 * pairs.T @ pairs @ weights
    assert 0 < np.count_nonzero(weights) < 6 and (gradient[weights == 0] > 0).all()
    assert gradient[weights > 0] == pytest.approx(0, abs=1e-5)


def reference_features(text):
    words = text.split()
    return Counter(
        words
        + [word[:size] for word in words for size in range(4, 9) if len(word) > size]
    )


def test_working_set_fit_matches_dense_fit_over_all_features(spark, monkeypatch):
    rng = Random(7)
    insults = ["nitwit", "blockhead", "blockheads", "oaf", "lout", "dunce"]
    labels = np.array([int(i % 3 == 0) for i in range(150)])
    texts = [
        " ".join(
            generate_words(rng, 12, 90)
            + [rng.choice(["gay", "deaf"]), rng.choice(insults)] * has_insult
        )
        for has_insult in [*labels[:-9], *1 - labels[-9:]]
    ]
    swaps = [
        (text, variant)
        for text in texts
        for variant in IdentitySwapper().counterfactuals(text)
    ]
    names = sorted(
        reference_features(" ".join(texts + [variant for _, variant in swaps]))
    )

    def vectorize(text):
        counts = reference_features(text)
        return np.log1p([counts[name] for name in names])

    dense = np.array(list(map(vectorize, texts)))
    pair_diffs = np.array([vectorize(b) - vectorize(a) for a, b in swaps])
    weights = np.zeros(len(names))
    intercept = 0.0
    penalty = pair_diffs.T @ pair_diffs
    for _ in range(30_000):
        errors = sigmoid(dense @ weights + intercept) - labels
        gradient = dense.T @ errors + 1 + 0.2 * weights + penalty @ weights
        weights = np.maximum(weights - 0.005 * gradient, 0)
        intercept -= 0.005 * (errors.sum() + sigmoid(intercept) - 0.1)

    monkeypatch.setattr(toxicity, "_GROWTH", 8)
    settings = TrainingSettings(pairing=1, lasso=1, ridge=0.2, tolerance=1e-5)
    model = ToxicityModel.fit(
        documents(spark, texts), make_labels_df(spark, labels), settings
    )
    lengths = np.array(list(map(len, names)))
    name_bytes = "".join(names).encode()
    hashes = hash_spans(
        np.frombuffer(name_bytes, np.uint8), lengths.cumsum() - lengths, lengths
    )
    indices = model.features.get_indexer(hashes.view(np.int64))
    assert np.append(model.weights, 0)[indices] == pytest.approx(weights, abs=2e-3)
    assert (
        model.intercept == pytest.approx(intercept, abs=2e-3)
        and len(model.weights) > 16
    )


def test_learns_hundreds_of_insults_with_uneven_frequencies(spark):
    rng = Random(9)
    insults = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(400)]
    insults_per_doc = [
        [insult] for i, insult in enumerate(insults) for _ in range((8, 12)[i % 2])
    ] + [[]] * 8000
    texts = [" ".join(generate_words(rng, 10) + words) for words in insults_per_doc]
    model = ToxicityModel.fit(
        documents(spark, texts), make_labels_df(spark, map(len, insults_per_doc))
    )
    scores = score_texts(
        spark,
        model,
        [" ".join([*generate_words(rng, 10), word]) for word in ["kind", *insults]],
    )
    assert scores[0] < TOXICITY_THRESHOLD < min(scores[1:])


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    spark, biased, model
):
    unpaired_model = ToxicityModel.fit(*biased, TrainingSettings(pairing=0))
    assert (
        min(score_texts(spark, unpaired_model, NEUTRAL_MENTIONS)) > TOXICITY_THRESHOLD
    )
    assert max(score_texts(spark, model, NEUTRAL_MENTIONS)) < TOXICITY_THRESHOLD / 3


def test_detects_insults_regardless_of_case_inflection_and_position(spark, model):
    toxic_texts = [
        "what a NITWIT!",
        "“dunce”…",
        "a blockheaded plan",
        f"{LONG_TEXT} dolt",
    ]
    assert min(score_texts(spark, model, toxic_texts)) > TOXICITY_THRESHOLD
    assert (
        0
        < max(score_texts(spark, model, [None, "", LONG_TEXT, "a loaf"]))
        < TOXICITY_THRESHOLD
    )


def test_drop_toxic_preserves_clean_rows_and_schema(unruly, model):
    toxic_df = unruly.withColumn("text", F.lit("you lout"))
    clean_df = model.drop_toxic(unruly.union(toxic_df))
    assert clean_df.dtypes == unruly.dtypes
    assert values(clean_df, "doc_id", "text") == sort_nulls_last(make_edge_case_rows())


def test_training_sample_respects_max_rows(biased):
    assert sample_labelled_texts(*biased, "toxic", max_rows=25).count() == 25


@pytest.mark.parametrize(
    "toxic", [[], [0, None, 0]], ids=["no labels", "nothing toxic"]
)
def test_flags_nothing_without_toxic_training_examples(
    spark, unruly, no_documents, toxic
):
    model = ToxicityModel.fit(unruly, make_labels_df(spark, toxic))
    assert model.drop_toxic(unruly).count() == len(make_edge_case_rows())
    assert model.score(no_documents).isEmpty()
