"""Deterministic document quality rules based on simple text counts and a likelihood ratio."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.documents import column
from tillmark.llm.ngram_ratio import NgramRatio
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import map_texts
from tillmark.llm.words import ngrams, split_words, translate_bytes

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality rules.

    ``min_log_ratio`` is in nats per n-gram, where 0 means a text is equally likely under both
    models. The default is slightly negative to keep texts for which the models have no evidence.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def _count_duplicate_lines(text: np.ndarray) -> int:
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_hashes = ngrams(word_hashes, _WINDOW_WORDS)
    distinct, counts = ngram_hashes.counted()
    covered = np.zeros(word_hashes.row_count, np.int64)
    pairs = zip(ngram_hashes.rows(), distinct.where(counts > 1).rows(), strict=True)
    for i, (row, repeated) in enumerate(pairs):
        if len(repeated):
            starts = np.flatnonzero(
                repeated.take(repeated.searchsorted(row), mode="clip") == row
            )
            covered[i] = (
                np.minimum(starts[1:] - starts[:-1], _WINDOW_WORDS).sum()
                + _WINDOW_WORDS
            )
    return covered


def compute_text_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Count each text's words, word code points, symbols, duplicate lines and repeated words."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = split_words(texts)
    whitespace_counts = (
        text_bytes.lengths - RaggedArray(words.lengths, words.offsets).sums()
    )
    return (
        np.diff(words.offsets),
        pc.utf8_length(texts).to_numpy() - whitespace_counts,
        text_bytes.where(
            translate_bytes(text_bytes.values, _IS_SYMBOL).view(bool)
        ).lengths,
        np.fromiter(map(_count_duplicate_lines, text_bytes.rows()), np.int64),
        _count_repeated_words(words.hashes()),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRatio,
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics and flags for each row independently, in one pass with no shuffle.

    - ``n_words`` and ``word_chars``: number of words and of code points in those words;
    - ``n_symbols``: number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a trigram that repeats within the text;
    - ``log_ratio``: mean log-ratio of the text's n-grams under ``model``, or 0 if it has none;
    - ``base_failed``: too few words (e.g. empty or null text) or too many repeated words;
    - ``kept``: the base checks passed and ``log_ratio`` meets its threshold.
    """

    def compute_metrics(texts):
        ngram_counts, log_ratio_sums = model.weigh(texts)
        return *compute_text_counts(texts), log_ratio_sums / np.maximum(ngram_counts, 1)

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    flagged_df = map_texts(docs, compute_metrics, _METRICS_SCHEMA, carry).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= thresholds.min_log_ratio),
        }
    )
    return flagged_df.select(
        *map(column, flagged_df.drop("log_ratio").columns), "log_ratio"
    )
