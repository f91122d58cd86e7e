"""A minimal acyclic transducer from words to their token ids (Mihov and Maurel, 2001).

Words share states for both common prefixes and common suffixes. Each id is emitted on the earliest
arc that determines it, which is what allows suffixes to be shared. The serialized format consists
of flat little-endian arrays that are read from a memory map without copying:

    header    arc count, output id count and start state, as i64
    keys      i64 per arc, ascending: source state * 257 + input byte (256 for end of word)
    offsets   i64 per arc, plus one: start offset of the arc's output
    targets   u32 per arc: target state
    outputs   u32 per output id
"""

from array import array
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tillmark.llm.ragged import RaggedArray

_END_SYMBOL = 256
_ALPHABET_SIZE = 257


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its ids."""
    keys = array("q")
    offsets = array("q", [0])
    targets = array("I")
    outputs = array("I")
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
        """Return the state for ``words`` after ``depth`` shared bytes and ``num_emitted`` ids."""
        arcs = []
        for next_byte, group in groupby(words, lambda word: word[depth : depth + 1]):
            branch = list(group)
            common_ids = commonprefix([tuple(entries[word]) for word in branch])
            target = build_state(branch, depth + 1, len(common_ids)) if next_byte else 0
            arcs.append(
                (
                    next_byte[0] if next_byte else _END_SYMBOL,
                    target,
                    *common_ids[num_emitted:],
                )
            )
        signature = tuple(sorted(arcs))
        if signature not in states:
            for symbol, target, *ids in signature:
                keys.append(len(states) * _ALPHABET_SIZE + symbol)
                targets.append(target)
                outputs.extend(ids)
                offsets.append(len(outputs))
            states[signature] = len(states)
        return states[signature]

    start_state = build_state(sorted(entries), 0, 0)
    int64_sections = np.array(
        [len(keys), len(outputs), start_state, *keys, *offsets], "<i8"
    )
    return int64_sections.tobytes() + np.asarray(targets + outputs, "<u4").tobytes()


class Transducer:
    """A compiled, memory-mapped transducer. All processes on a machine share its pages."""

    def __init__(self, path: str):
        buffer = np.memmap(path, np.uint8, "r").view(np.ndarray)
        num_arcs, _, self._start = buffer[:24].view("<i8").tolist()
        section_ends = np.cumsum([8 * num_arcs, 8 * (num_arcs + 1), 4 * num_arcs])
        keys, offsets, targets, outputs = np.split(buffer[24:], section_ends)
        self._keys = keys.view("<i8")
        self._targets = targets.view("<u4")
        self._outputs = RaggedArray(outputs.view("<u4"), offsets.view("<i8"))

    @property
    def state_count(self) -> int:
        return self._start + 1

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the known words, and their ids. Traversal is vectorized across words."""
        is_known = np.zeros(words.row_count, bool)
        lengths = words.lengths
        active = np.arange(words.row_count if len(self._keys) else 0)
        states = np.full(len(active), self._start)
        data, depth = np.append(words.values, 0), 0
        matched_arcs = [active[:0]]
        matched_words = [active[:0]]
        while len(active):
            at_end = lengths[active] == depth
            search_keys = states * _ALPHABET_SIZE + np.where(
                at_end, _END_SYMBOL, data[words.offsets[active] + depth]
            )
            arcs = self._keys.searchsorted(search_keys)
            found = self._keys.take(arcs, mode="clip") == search_keys
            matched_arcs.append(arcs[found])
            matched_words.append(active[found])
            is_known[active[found & at_end]] = True
            still_active = found & ~at_end
            active = active[still_active]
            states = self._targets[arcs[still_active]].astype(int)
            depth += 1

        arcs = np.concatenate(matched_arcs)
        word_indices = np.concatenate(matched_words)
        has_output = is_known[word_indices] & (
            self._outputs.offsets[arcs] < self._outputs.offsets[arcs + 1]
        )
        paths = RaggedArray.of_owned(
            arcs[has_output], word_indices[has_output], words.row_count
        )
        return is_known, self._outputs.take(paths.values).joined(paths.offsets)
