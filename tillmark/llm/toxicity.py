"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

Labelled toxic texts often name the groups they attack, so a naive classifier learns to flag the
identity terms themselves. Here each labelled text that names a group is rewritten to name others,
and any change in its logit is penalised (counterfactual logit pairing: Garg et al., 2019).

The features are lower-cased words and their byte prefixes, which approximate stems. Weights are
sparse and non-negative, so padding an insult with harmless text cannot lower its score.

The lasso selects from all features of the labelled sample using a working-set method. Each
iteration fits the working set, computes the loss gradient for every other feature in Spark, and
adds features that would reduce the loss. When none remain, the fit is optimal over all features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.documents import sample_labelled_texts
from tillmark.llm.identities import IdentitySwapper
from tillmark.llm.paired_logistic import (
    SparseMatrix,
    compute_base_logit,
    fit_paired_logistic,
    sigmoid,
)
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import (
    CHUNK_BYTES,
    chunk_batches,
    map_batches,
    map_texts,
    shuffles_released,
    sanitized_text,
)
from tillmark.llm.words import PUNCTUATION_DROPPED, hash_spans, split_words
from tillmark.scratch import materialize

TOXICITY_THRESHOLD = 0.3
_STEM_LENGTHS = range(4, 9)
# Each iteration adds up to this many features, or up to the working set's size if that is larger.
_GROWTH = 1024
# Gradients are summed as integer multiples of this, so the result is independent of row order.
_RESOLUTION = 2.0**-24
# No-break spaces, guillemets, inverted marks, and typographic dashes, quotes and ellipses.
_UNICODE_PUNCTUATION = r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{2027}]"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training on all features of at most ``max_rows`` labelled texts.

    ``pairing`` is the weight of the counterfactual penalty. ``tolerance`` is the convergence
    threshold for step sizes and gradients.
    """

    max_rows: int = 20_000
    pairing: float = 1.0
    lasso: float = 1.0
    ridge: float = 0.2
    tolerance: float = 1e-3
    swapper: IdentitySwapper = field(default_factory=IdentitySwapper)


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    """Return each text's word hashes, followed by its stem hashes for each stem length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = split_words(normalized, PUNCTUATION_DROPPED)
    groups = [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        starts = RaggedArray(words.starts, words.offsets).where(
            words.lengths > stem_length
        )
        lengths = np.full(len(starts.values), stem_length)
        groups.append(
            starts.with_values(hash_spans(words.data, starts.values, lengths))
        )
    return [group.with_values(group.values.view(np.int64)) for group in groups]


def _build_design_matrix(
    texts: pa.Array, features: pd.Index | None = None
) -> tuple[pd.Index, SparseMatrix]:
    """Return ``features`` (default: all in ``texts``) and a sparse matrix of their log1p counts."""
    groups = _extract_features(texts)
    flat_indices = []
    if features is None:
        features = pd.Index(
            pd.unique(np.concatenate([group.values for group in groups]))
        )
    for group in groups:
        columns = features.get_indexer(group.values)
        matched = group.with_values(columns).where(columns >= 0)
        flat_indices.append(matched.owners * len(features) + matched.values)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, len(features))
    return features, SparseMatrix(
        rows, columns, np.log1p(counts), (len(texts), len(features))
    )


def _compute_counterfactual_deltas(
    texts: pa.Array, swapper: IdentitySwapper, features: pd.Index | None = None
) -> Iterator[tuple[pd.Index, SparseMatrix]]:
    """For each text with an identity term, yield the feature deltas of its counterfactuals."""
    for text in texts.to_pylist():
        if counterfactuals := swapper.counterfactuals(text):
            feature_index, matrix = _build_design_matrix(
                pa.array([text, *counterfactuals]), features
            )
            dense = np.zeros(matrix.shape)
            dense[matrix.rows, matrix.columns] = matrix.values
            deltas = dense[1:] - dense[0]
            yield feature_index, SparseMatrix(
                *deltas.nonzero(), deltas[deltas.nonzero()], deltas.shape
            )


def _rank_candidate_features(
    sample: DataFrame, model: "ToxicityModel", settings: TrainingSettings
) -> pd.Index:
    """Return the top features not yet in the model, by descending expected loss reduction."""

    def compute_derivatives(
        features: pd.Index, rows: SparseMatrix, labels: np.ndarray | None
    ) -> list:
        weight_indices = model.features.get_indexer(features)
        scores = rows.times(np.append(model.weights, 0)[weight_indices])
        if labels is None:
            grad = settings.pairing * scores
            hess = np.full(len(scores), settings.pairing)
        else:
            probabilities = sigmoid(model.intercept + scores)
            grad = probabilities - labels
            hess = probabilities * (1 - probabilities)
        terms = rows.values * grad[rows.rows], rows.values**2 * hess[rows.rows]
        sums = (
            np.bincount(rows.columns, np.rint(term / _RESOLUTION), len(features))
            for term in terms
        )
        return [
            np.asarray(column, np.int64)[weight_indices < 0]
            for column in (features, *sums)
        ]

    def compute_batch_derivatives(batches):
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            yield compute_derivatives(
                *_build_design_matrix(chunk["text"]), chunk["label"].to_numpy()
            )
            for features_and_deltas in _compute_counterfactual_deltas(
                chunk["text"], settings.swapper
            ):
                yield compute_derivatives(*features_and_deltas, labels=None)

    gradient = F.sum("slope") * _RESOLUTION + settings.lasso
    gain = F.try_divide(
        gradient * gradient, F.sum("curvature") * _RESOLUTION + settings.ridge
    )
    with shuffles_released(sample.sparkSession):
        candidates = materialize(
            map_batches(
                sample,
                compute_batch_derivatives,
                "feature long, slope long, curvature long",
            )
            .groupBy("feature")
            .agg(gradient.alias("slope"), gain.alias("fall"))
            .where(F.col("slope") < -settings.tolerance)
        )
    top_candidates = candidates.orderBy(F.desc("fall"), "feature").limit(
        max(_GROWTH, len(model.features))
    )
    return pd.Index(top_candidates.toArrow()["feature"].to_numpy())


def _build_training_rows(
    sample: DataFrame, features: pd.Index, swapper: IdentitySwapper
) -> pa.Table:
    """Collect one sparse row per labelled text and one unlabelled row per counterfactual delta."""

    def to_list_arrays(matrix: SparseMatrix) -> list[pa.Array]:
        parts = matrix.columns, matrix.values
        return [
            RaggedArray.of_owned(part, matrix.rows, matrix.shape[0]).as_lists()
            for part in parts
        ]

    def featurize_batches(batches):
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            yield chunk["label"], *to_list_arrays(
                _build_design_matrix(chunk["text"], features)[1]
            )
            for _, deltas in _compute_counterfactual_deltas(
                chunk["text"], swapper, features
            ):
                yield pa.nulls(deltas.shape[0], pa.int32()), *to_list_arrays(deltas)

    rows = map_batches(
        sample, featurize_batches, "label int, columns array<int>, values array<float>"
    )
    # Sort by row hash so that the summation order, and therefore the model, is deterministic.
    return (
        rows.withColumn("order", F.xxhash64(*rows.columns)).toArrow().sort_by("order")
    )


def _to_sparse_matrix(rows: pa.Table, num_features: int) -> SparseMatrix:
    columns = RaggedArray.of_lists(rows["columns"])
    values = RaggedArray.of_lists(rows["values"]).values
    return SparseMatrix(
        columns.owners,
        columns.values,
        values.astype(float),
        (rows.num_rows, num_features),
    )


@dataclass(frozen=True)
class ToxicityModel:
    features: pd.Index
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Train on the texts in ``docs`` whose ``doc_id`` has a 0/1 ``toxic`` value in ``labels``.

        Texts are deduplicated. Without toxic examples, every text gets the same low score.
        """
        labelled = sample_labelled_texts(docs, labels, "toxic", settings.max_rows)
        sample = materialize(
            labelled.select("label", sanitized_text().alias("text")).distinct()
        )
        toxic_count, total_count = sample.agg(
            F.count_if(F.col("label") > 0), F.count("*")
        ).first()
        model = cls(
            pd.Index([], np.int64),
            np.zeros(0),
            compute_base_logit(toxic_count, total_count),
        )
        while len(new_features := _rank_candidate_features(sample, model, settings)):
            model = cls._fitted_on(
                sample, model.features.append(new_features), settings
            )
        is_active = model.weights > 0
        return cls(model.features[is_active], model.weights[is_active], model.intercept)

    @classmethod
    def _fitted_on(
        cls, sample: DataFrame, features: pd.Index, settings: TrainingSettings
    ) -> Self:
        rows = _build_training_rows(sample, features, settings.swapper)
        examples = rows.filter(rows["label"].is_valid())
        coefficients = fit_paired_logistic(
            _to_sparse_matrix(examples, len(features)),
            examples["label"].to_numpy(),
            _to_sparse_matrix(rows.filter(rows["label"].is_null()), len(features)),
            settings.lasso,
            settings.ridge,
            settings.pairing,
            settings.tolerance,
        )
        return cls(features, *coefficients)

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Compute a 0 to 1 ``score`` for each row from its text alone. Empty text scores lowest."""

        def score_batch(texts):
            _, matrix = _build_design_matrix(texts, self.features)
            return [sigmoid(self.intercept + matrix.times(self.weights))]

        return map_texts(docs, score_batch, "score double", carry)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns, without a shuffle."""
        scored = self.score(
            docs.select("text", F.struct("*").alias("row")), carry=["row"]
        )
        return scored.where(F.col("score") < threshold).select("row.*")
