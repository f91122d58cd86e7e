"""A small neural network that predicts a masked word from its surrounding context window."""

from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

from tillmark.llm.ragged import lengths_to_offsets


@dataclass(frozen=True)
class NetworkShape:
    """Dimensions: ``positions`` context words, ``inputs`` input symbols and ``fan**2`` outputs."""

    positions: int
    inputs: int
    hidden: int
    fan: int

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings and of the weights and biases for both softmax levels."""
        return [
            (self.positions * self.inputs, self.hidden),
            (self.fan + 1, self.fan, self.hidden),
            (self.fan + 1, self.fan, 1),
        ]


class WindowNetwork:
    """A network whose hidden layer is the tanh of summed position-specific context embeddings.

    The output is a two-level hierarchical softmax (class, then member), so a prediction computes
    ``2 * fan`` logits instead of ``fan**2``. All parameters are views of one flat vector.
    """

    def __init__(self, shape: NetworkShape, parameters: np.ndarray | None = None):
        offsets = lengths_to_offsets([prod(layer) for layer in shape.layers])
        self.shape = shape
        self.parameters = np.zeros(offsets[-1], np.float32)
        if parameters is not None:
            self.parameters[:] = parameters
        self.embeddings, self.weights, self.biases = (
            self.parameters[start:stop].reshape(layer)
            for layer, (start, stop) in zip(
                shape.layers, pairwise(offsets), strict=True
            )
        )

    def __reduce__(self):
        return WindowNetwork, (self.shape, self.parameters)

    @classmethod
    def untrained(cls, shape: NetworkShape, output_counts: np.ndarray, seed: int):
        """Initialize a network that predicts roughly the unigram distribution for any context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.02, network.embeddings.shape)
        network.weights[:] = rng.normal(0, 0.1, network.weights.shape)
        counts = output_counts.reshape(shape.fan, shape.fan) + 1.0
        counts = np.vstack((counts, counts.sum(axis=1)))
        network.biases[..., 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def _rows(self, contexts: np.ndarray) -> np.ndarray:
        return contexts + self.shape.inputs * np.arange(self.shape.positions)[:, None]

    def _hidden(self, contexts: np.ndarray) -> np.ndarray:
        return np.tanh(self.embeddings.take(self._rows(contexts), axis=0).sum(axis=0))

    def _choices(self, hidden: np.ndarray, sorted_targets: np.ndarray):
        """Yield the index, example slice, target indices and probabilities of each softmax."""
        fan_out = self.shape.fan
        classes, members = np.divmod(sorted_targets, fan_out)
        spans = (
            slice(*bounds)
            for bounds in pairwise(classes.searchsorted(np.arange(fan_out + 1)))
        )
        softmaxes = [*((span, members[span]) for span in spans), (slice(None), classes)]
        for node, (examples, labels) in enumerate(softmaxes):
            logits = self.weights[node] @ hidden[examples].T + self.biases[node]
            exp_logits = np.exp(logits - logits.max(axis=0))
            yield node, examples, (
                labels,
                np.arange(len(labels)),
            ), exp_logits / exp_logits.sum(axis=0)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return log P(target | context) per example. ``contexts`` has one row per position."""
        order = targets.argsort(kind="stable")
        log_probs = np.zeros(len(targets))
        softmaxes = self._choices(self._hidden(contexts[:, order]), targets[order])
        for _, examples, target_indices, probabilities in softmaxes:
            log_probs[order[examples]] += np.log(
                np.maximum(probabilities[target_indices], 1e-30)
            )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the total negative log-likelihood's gradient, laid out like ``parameters``."""
        order = targets.argsort(kind="stable")
        contexts = contexts[:, order]
        grads = WindowNetwork(self.shape)
        hidden = self._hidden(contexts)
        hidden_grad = np.zeros_like(hidden)
        for node, examples, target_indices, logit_grad in self._choices(
            hidden, targets[order]
        ):
            logit_grad[target_indices] -= 1
            grads.weights[node] = logit_grad @ hidden[examples]
            grads.biases[node, :, 0] = logit_grad.sum(axis=1)
            hidden_grad[examples] += logit_grad.T @ self.weights[node]
        hidden_grad *= 1 - hidden * hidden

        embedding_grad = grads.embeddings.reshape(
            self.shape.positions, self.shape.inputs, -1
        )
        for unit, unit_grad in enumerate(hidden_grad.T.astype(float, order="C")):
            for position, symbols in enumerate(contexts):
                embedding_grad[position, :, unit] = np.bincount(
                    symbols, unit_grad, self.shape.inputs
                )
        return grads.parameters
