"""Likelihood ratio of a text under a trusted-text model versus a raw-corpus model.

Both models are multinomials over hashed unigrams and bigrams (Xie et al., 2023). Case is preserved
and punctuation runs are separate tokens, because both help distinguish prose from noise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import sum_vectors
from tillmark.llm.words import PUNCTUATION_SEPARATED, ngrams, split_words


def hash_ngrams(texts: pa.Array, num_buckets: int) -> list[RaggedArray]:
    """Return the hash buckets of each text's unigrams and bigrams, as two arrays."""
    word_hashes = split_words(texts, PUNCTUATION_SEPARATED).hashes()
    return [
        hashes.with_values((((hashes.values >> 32) * num_buckets) >> 32).view(np.int64))
        for hashes in (word_hashes, ngrams(word_hashes, 2))
    ]


def count_ngram_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""

    def count_buckets(chunks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for texts in chunks:
            for features in hash_ngrams(texts, num_buckets):
                counts += np.bincount(features.values, minlength=num_buckets)
        return counts

    return sum_vectors(docs, count_buckets, num_buckets)


@dataclass(frozen=True)
class NgramRatio:
    """Per-bucket log-ratios of target probability to raw-corpus probability."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_docs: DataFrame,
        raw_docs: DataFrame,
        num_buckets=1 << 16,
        smoothing=16.0,
    ) -> Self:
        """Fit the model on all n-grams of both DataFrames, which only need a ``text`` column.

        Raw counts are scaled to the target total, then ``smoothing`` is added to every bucket of
        both. The ratio therefore stays near 1 where target data is sparse, and is 1 everywhere if
        the target is empty.
        """
        target_counts = count_ngram_buckets(target_docs, num_buckets)
        raw_counts = count_ngram_buckets(raw_docs, num_buckets)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + smoothing) / (expected + smoothing)))

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and the sum of its n-gram log-ratios."""
        feature_sets = hash_ngrams(texts, len(self.log_ratios))
        sums = (
            features.with_values(self.log_ratios[features.values]).sums()
            for features in feature_sets
        )
        return sum(features.lengths for features in feature_sets), sum(sums)
