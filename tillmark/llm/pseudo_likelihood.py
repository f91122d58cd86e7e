"""Score documents by pseudo-likelihood, predicting each word from its left and right context.

A word's probability is the probability of its *slot* (output class), which a window network
predicts from the context, times the word's relative corpus frequency within that slot. The most
frequent words have dedicated slots; the rest share one slot per spelling class. Every word in the
corpus is counted, trained on and scored using its own count: tasks keep the counts of frequent
words in memory, and the remaining counts are joined to the documents.

Training uses local SGD with model averaging. Documents are sharded and sorted within each shard by
hash. Each shard trains a copy of the network, and the updates are averaged on the executors. Shards
are grouped into a few folds that run sequentially, each starting from the previous fold's average.
The model therefore depends on the documents, but not on how the input is partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.documents import column
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import (
    map_texts,
    get_top_terms,
    sum_vectors_by_shard,
    count_terms,
)
from tillmark.llm.window_network import NetworkShape, WindowNetwork
from tillmark.llm.words import PUNCTUATION_DROPPED, split_words, translate_bytes
from tillmark.operators.skew import lookup
from tillmark.scratch import materialize

# A word's spelling class encodes its capitalisation, trailing punctuation and a hash of its prefix.
# The class is stored in the low bits of the word's key.
_SPELLING_CLASSES = 128
# Fixed-point resolution for summing parameter updates.
_RESOLUTION = 2.0**-16
# Fixed-point resolution for the logs of joined counts, which makes their sum order-independent.
_LOG_RESOLUTION = 2.0**-26
_SCORE_COLUMNS = ("n_tokens", "pseudo_log_likelihood", "pseudo_perplexity")


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    ``embedded`` is the number of words with their own embedding, and ``shard_words`` is the
    approximate number of words per training shard. ``vocabulary`` is the number of word counts that
    tasks keep in memory to avoid a join; it does not affect scores.
    """

    radius: int = 2
    hidden: int = 16
    fan: int = 16
    embedded: int = 1024
    vocabulary: int = 1 << 17
    shard_words: int = 1 << 19
    folds: int = 6
    epochs: int = 1
    batch_words: int = 4096
    learning_rate: float = 0.15
    seed: int = 0

    def __post_init__(self):
        if self.fan**2 < _SPELLING_CLASSES:
            raise ValueError(
                f"fan must give at least {_SPELLING_CLASSES} slots, not {self.fan**2}"
            )


class Examples(NamedTuple):
    """Each word's context symbols, slot, and log relative frequency within that slot.

    For words outside the in-memory vocabulary (``is_unlisted``), the frequency uses a count of 1.
    """

    contexts: np.ndarray
    slots: np.ndarray
    log_shares: RaggedArray
    keys: RaggedArray
    is_unlisted: np.ndarray


def _compute_word_keys(texts: pa.Array) -> RaggedArray:
    words = split_words(texts)
    last_idx = words.starts + words.lengths - 1
    first_byte = words.data[words.starts]
    second_byte = words.data[np.minimum(words.starts + 1, last_idx)]
    is_capitalised = (first_byte >= ord("A")) & (first_byte <= ord("Z"))
    ends_with_punct = translate_bytes(words.data[last_idx], PUNCTUATION_DROPPED) == 0
    spelling_class = (
        64 * is_capitalised + 32 * ends_with_punct + (first_byte * 7 + second_byte) % 32
    )
    return RaggedArray(
        words.hashes().values.view(np.int64) & -_SPELLING_CLASSES | spelling_class,
        words.offsets,
    )


class Vocabulary:
    """Corpus word counts, with the most frequent in memory and the rest (unlisted words) in Spark.

    ``recurring`` contains each unlisted ``term`` with a ``count`` above 1. All other unlisted
    words, including those not in the corpus, default to a count of 1.
    """

    def __init__(self, docs: DataFrame, settings: ModelSettings):
        self._settings = settings
        counts = materialize(
            count_terms(
                docs, lambda texts: pa.array(_compute_word_keys(texts).values), "long"
            )
        )
        dedicated_slots = settings.fan**2 - _SPELLING_CLASSES
        top_terms = get_top_terms(
            counts, max(settings.vocabulary, settings.embedded, dedicated_slots)
        )
        keys = top_terms["term"].to_numpy()
        top_counts = top_terms["count"].to_numpy()
        spelling_classes = keys % _SPELLING_CLASSES

        self.recurring = counts.where("count > 1")
        if len(keys):
            count = F.col("count")
            cutoff_count = int(top_counts[-1])
            is_excluded_tie = (count == cutoff_count) & (F.col("term") > int(keys[-1]))
            self.recurring = self.recurring.where(
                (count < cutoff_count) | is_excluded_tie
            )

        # Add a pseudocount of 1 to each class so unseen words have non-zero probability.
        unlisted_totals = 1.0 - np.bincount(
            spelling_classes, top_counts, _SPELLING_CLASSES
        )
        by_class = counts.groupBy(F.pmod("term", F.lit(_SPELLING_CLASSES)))
        for spelling_class, total in by_class.agg(F.sum("count")).collect():
            unlisted_totals[spelling_class] += total

        # One entry per in-memory word, followed by one per spelling class for unlisted words.
        ranks = np.append(np.arange(len(keys)), np.full(_SPELLING_CLASSES, 1 << 30))
        spelling_classes = np.append(spelling_classes, np.arange(_SPELLING_CLASSES))

        def assign_ids(num_dedicated: int) -> np.ndarray:
            return np.where(
                ranks < num_dedicated, _SPELLING_CLASSES + ranks, spelling_classes
            )

        self._keys = pd.Index(keys)
        self._symbols = assign_ids(settings.embedded)
        self._slots = assign_ids(dedicated_slots).astype(np.uint16)
        totals = np.append(top_counts, unlisted_totals)
        self.slot_counts = np.bincount(self._slots, totals, settings.fan**2)
        word_counts = np.append(top_counts, np.ones(_SPELLING_CLASSES))
        self._log_shares = np.log(word_counts / self.slot_counts[self._slots])

    def __getstate__(self) -> dict:
        """Exclude the ``recurring`` DataFrame so only in-memory state is serialized to tasks."""
        return {
            name: value for name, value in vars(self).items() if name != "recurring"
        }

    def unlisted_counts(self, keys: np.ndarray) -> np.ndarray:
        """Fetch the counts of the given unlisted words from Spark."""
        if not len(keys):
            return np.ones(0)
        terms_df = self.recurring.sparkSession.createDataFrame(
            pa.table({"term": np.unique(keys)})
        )
        matched = self.recurring.join(terms_df, "term", "left_semi").toArrow()
        indices = pd.Index(matched["term"].to_numpy()).get_indexer(keys)
        return np.append(matched["count"].to_numpy(), 1)[indices]

    @property
    def edge_symbol(self) -> int:
        """The padding symbol used at both ends of a text, which is also the highest symbol id."""
        return _SPELLING_CLASSES + self._settings.embedded

    def examples(self, texts: pa.Array) -> Examples:
        keys = _compute_word_keys(texts)
        radius = self._settings.radius
        entries = self._keys.get_indexer(keys.values)
        is_unlisted = entries < 0
        entries = np.where(
            is_unlisted, len(self._keys) + keys.values % _SPELLING_CLASSES, entries
        )
        positions = np.arange(len(entries)) + radius * (keys.owners + 1)
        padded = np.full(len(entries) + radius * (keys.row_count + 1), self.edge_symbol)
        padded[positions] = self._symbols[entries]
        contexts = np.stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ]
        )
        log_shares = keys.with_values(self._log_shares[entries])
        return Examples(contexts, self._slots[entries], log_shares, keys, is_unlisted)


@dataclass(frozen=True)
class MaskedWordModel:
    vocabulary: Vocabulary
    network: WindowNetwork
    settings: ModelSettings

    @classmethod
    def fit(cls, docs: DataFrame, settings: ModelSettings = ModelSettings()) -> Self:
        """Build the vocabulary from ``docs`` and train on every word once per epoch."""
        vocabulary = Vocabulary(docs, settings)
        shape = NetworkShape(
            2 * settings.radius,
            vocabulary.edge_symbol + 1,
            settings.hidden,
            settings.fan,
        )
        network = WindowNetwork.untrained(shape, vocabulary.slot_counts, settings.seed)
        model = cls(vocabulary, network, settings)
        num_shards = int(vocabulary.slot_counts.sum()) // settings.shard_words + 1
        for epoch in range(settings.epochs):
            doc_hash = F.xxhash64("doc_id", "text", F.lit(epoch))
            sharded_docs = docs.select(
                F.pmod(doc_hash, F.lit(num_shards)), doc_hash, "text"
            )
            sharded_docs = sharded_docs.toDF("shard", "turn", "text")
            for fold in range(min(settings.folds, num_shards)):
                model = model._trained_on(
                    sharded_docs.where(F.col("shard") % settings.folds == fold)
                )
        return model

    def _trained_on(self, sharded_docs: DataFrame) -> Self:
        params = self.network.parameters
        update_sums = sum_vectors_by_shard(
            sharded_docs, self._local_change, len(params) + 1
        )
        new_params = params + update_sums[:-1] * _RESOLUTION / max(update_sums[-1], 1)
        return type(self)(
            self.vocabulary,
            WindowNetwork(self.network.shape, new_params),
            self.settings,
        )

    def _local_change(self, chunks: Iterator[pa.Array]) -> np.ndarray:
        """Return one shard's AdaGrad update weighted by its step count, followed by that count."""
        network = WindowNetwork(self.network.shape, self.network.parameters)
        grad_sq_sum = np.ones_like(network.parameters)
        steps = 0
        for texts in chunks:
            contexts, slots, *_ = self.vocabulary.examples(texts)
            stride = -(-len(slots) // self.settings.batch_words)
            # Use strided batches so each one samples words from across the whole chunk.
            for offset in range(stride):
                gradient = network.gradient(
                    contexts[:, offset::stride], slots[offset::stride]
                )
                grad_sq_sum += gradient * gradient
                network.parameters -= (
                    self.settings.learning_rate * gradient / np.sqrt(grad_sq_sum)
                )
            steps += stride
        update = np.rint((network.parameters - self.network.parameters) / _RESOLUTION)
        return np.append(update.astype(np.int64), 1) * steps

    def _predicted(self, examples: Examples) -> RaggedArray:
        """Add each word's slot log-probability to ``log_shares`` in place and return the result."""
        contexts, slots, log_shares, *_ = examples
        for start in range(0, len(slots), 2 * self.settings.batch_words):
            batch = slice(start, start + 2 * self.settings.batch_words)
            slot_log_probs = self.network.log_probabilities(
                contexts[:, batch], slots[batch]
            )
            log_shares.values[batch] += slot_log_probs
        return log_shares

    def word_log_probabilities(self, texts: pa.Array) -> RaggedArray:
        """Return the log-probability of each word in each text, given its context.

        This queries Spark for the counts of unlisted words, so it must be called on the driver.
        """
        examples = self.vocabulary.examples(texts)
        log_probs = self._predicted(examples)
        unlisted_keys = examples.keys.values[examples.is_unlisted]
        log_probs.values[examples.is_unlisted] += np.log(
            self.vocabulary.unlisted_counts(unlisted_keys)
        )
        return log_probs

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Compute ``n_tokens``, ``pseudo_log_likelihood`` (nats) and ``pseudo_perplexity`` per row.

        A text with no words has a log-likelihood of 0 and a null perplexity. A score column
        replaces any ``carry`` column with the same name.
        """

        def score_batch(texts):
            examples = self.vocabulary.examples(texts)
            log_probs = self._predicted(examples)
            terms, term_counts = examples.keys.where(examples.is_unlisted).counted()
            term_counts = terms.with_values(term_counts)
            return (
                log_probs.lengths,
                log_probs.sums(),
                terms.as_lists(),
                term_counts.as_lists(),
            )

        totals_schema = "n_tokens long, pseudo_log_likelihood double"
        schema = f"{totals_schema}, _terms array<long>, _repeats array<long>"
        carry_aliases = {
            f"_{i}": name
            for i, name in enumerate(carry)
            if name.lower() not in _SCORE_COLUMNS
        }
        input_df = docs.select(
            *(column(name).alias(alias) for alias, name in carry_aliases.items()),
            "text",
        )
        # Ids may be null or duplicated, so add a surrogate key and materialize to keep it stable.
        base_scores = map_texts(input_df, score_batch, schema, input_df.columns[:-1])
        base_scores = materialize(
            base_scores.withColumn("_number", F.monotonically_increasing_id())
        )
        unlisted_df = base_scores.select(
            "_number", F.inline(F.arrays_zip("_terms", "_repeats"))
        )
        log_count = F.rint(F.log("count") / _LOG_RESOLUTION).cast("long")
        corrections = (
            lookup(
                unlisted_df.toDF("_number", "term", "repeats"),
                self.vocabulary.recurring,
                ["term"],
            )
            .groupBy("_number")
            .agg((F.sum(F.col("repeats") * log_count) * _LOG_RESOLUTION).alias("_gain"))
        )
        log_likelihood = F.col("pseudo_log_likelihood") + F.zeroifnull("_gain")
        score_cols = (
            F.col("n_tokens"),
            log_likelihood,
            F.exp(-F.try_divide(log_likelihood, "n_tokens")),
        )
        scored_df = base_scores.join(corrections, "_number", "left").select(
            *carry_aliases, *score_cols
        )
        return scored_df.toDF(*carry_aliases.values(), *_SCORE_COLUMNS)
