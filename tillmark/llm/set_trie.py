"""Trie-based set similarity search within a single tile of bounded size."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tillmark.llm.ragged import RaggedArray

# Probes traverse the trie in batches sized to keep the token membership table within this limit.
_TABLE_BYTES = 1 << 25


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class SetTrie:
    """A path-compressed trie over the rows of ``tokens`` at the indices in ``stored``.

    Each row of ``tokens`` must be sorted ascending in the same global order. ``sizes`` may exceed
    the row lengths by counting tokens unique to one set. Leaves are sorted, so a node is a range of
    leaves, and its edge ends at the shortest common prefix of adjacent leaves in that range.
    """

    def __init__(self, tokens: RaggedArray, sizes: np.ndarray, stored: np.ndarray):
        alphabet, ranks = np.unique(tokens.values, return_inverse=True)
        self._alphabet_size = len(alphabet)
        self._sets = tokens.with_values(ranks)
        self._sizes = sizes
        rows = list(self._sets.rows())
        self._leaves = np.array(
            sorted(stored, key=lambda i: rows[i].astype(">u4").tobytes())
        )
        self._paths = [rows[i] for i in self._leaves]
        self._partings = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

    def similar(
        self, query_indices: np.ndarray, threshold: Fraction, among_stored: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(stored index, matching query indices)`` for Jaccard similarity >= ``threshold``.

        If ``among_stored`` is true, also self-join the stored sets, reporting each similar pair
        once.
        """
        probes = (
            np.append(query_indices, self._leaves) if among_stored else query_indices
        )
        batch_size = max(1, _TABLE_BYTES // self._alphabet_size)
        for start in range(0, len(probes), batch_size):
            yield from self._walk(probes[start : start + batch_size], threshold)

    def _walk(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_sets = self._sets.take(probes)
        membership = np.zeros((self._alphabet_size, len(probes)), np.uint8)
        membership[probe_sets.values, probe_sets.owners] = 1
        sorted_keys = probe_sets.owners * self._alphabet_size + probe_sets.values
        leaf_positions = np.full(self._sets.row_count, -1)
        leaf_positions[self._leaves] = np.arange(len(self._leaves))
        leaf_positions = leaf_positions[probes]
        probe_sizes = self._sizes[probes]
        leaf_sizes = self._sizes[self._leaves]
        leaf_lengths = self._sets.lengths[self._leaves]
        # Two sets match when their overlap is at least this fraction of the sum of their sizes.
        min_ratio = threshold / (1 + threshold)

        # Each stack entry tracks a node's active probes, their overlap with the prefix shared by
        # all of its leaves, and the number of probe tokens remaining after that prefix.
        all_probes = np.arange(len(probes))
        stack = [
            (
                0,
                len(self._leaves),
                0,
                all_probes,
                np.zeros_like(all_probes),
                probe_sets.lengths,
            )
        ]
        while stack:
            start, stop, depth, active, overlap, remaining = stack.pop()
            prefix_lengths = self._partings[start : stop - 1]
            edge_end = (
                prefix_lengths.min() if len(prefix_lengths) else leaf_lengths[start]
            )
            if edge_end > depth:
                edge = self._paths[start][depth:edge_end]
                overlap = overlap + membership[edge].sum(axis=0, dtype=np.int32)[active]
                suffix_starts = sorted_keys.searchsorted(
                    active * self._alphabet_size + edge[-1], "right"
                )
                remaining = probe_sets.offsets[active + 1] - suffix_starts

            max_overlap = overlap + np.minimum(
                remaining, leaf_lengths[start:stop].max() - edge_end
            )
            min_size_sum = probe_sizes[active] + leaf_sizes[start:stop].min()
            is_candidate = (
                max_overlap * min_ratio.denominator
                >= min_size_sum * min_ratio.numerator
            )
            is_candidate &= leaf_positions[active] < stop - 1
            if not is_candidate.any():
                continue
            if len(prefix_lengths) == 0:
                yield self._leaves[start], probes[active[is_candidate]]
                continue
            candidate_state = (
                active[is_candidate],
                overlap[is_candidate],
                remaining[is_candidate],
            )
            child_bounds = [
                start,
                *(start + 1 + np.flatnonzero(prefix_lengths == edge_end)),
                stop,
            ]
            stack.extend(
                (*leaf_range, edge_end, *candidate_state)
                for leaf_range in pairwise(child_bounds)
            )
