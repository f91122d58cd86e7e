"""Split batches of texts into words, and compute 64-bit hashes of words and n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillmark.llm.ragged import RaggedArray, lengths_to_offsets


def _build_byte_classes(punctuation_class: int) -> bytes:
    """Build a byte-to-class lookup table. A word is a run of one class; class 0 is a separator."""
    classes = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation_class
    )
    return bytes(classes.get(chr(byte), 1) for byte in range(256))


PUNCTUATION_DROPPED = _build_byte_classes(0)
PUNCTUATION_ATTACHED = _build_byte_classes(1)
PUNCTUATION_SEPARATED = _build_byte_classes(2)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 30)) * _MIX_FIRST
    hashes ^= hashes >> 27
    hashes *= _MIX_SECOND
    hashes ^= hashes >> 31
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorized path that reads eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending = slice(None)
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        blocks = uint64_view[starts[pending] + offset] & masks
        hashes[pending] = _mix_hashes(hashes[pending] ^ blocks)
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


class WordSpans(NamedTuple):
    """Words as byte spans of ``data``. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            hash_spans(self.data, self.starts, self.lengths), self.offsets
        )

    def as_binary(self) -> pa.Array:
        """Return the words of all texts as a flat binary array."""
        return RaggedArray.of_spans(self.data, self.starts, self.lengths).as_binary()


def split_words(
    texts: pa.Array, class_table: bytes = PUNCTUATION_ATTACHED
) -> WordSpans:
    data, text_offsets = RaggedArray.of_bytes(texts)
    byte_classes = np.pad(translate_bytes(data, class_table), 1)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = prev_class != next_class
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & (next_class != 0))
    stops = np.flatnonzero(is_boundary & (prev_class != 0))
    return WordSpans(
        data, starts, stops - starts, np.searchsorted(starts, text_offsets)
    )


def ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every n-gram of ``size`` words in each row of word hashes, preserving order."""
    hashes = words.values[: max(len(words.values) - size + 1, 0)]
    for shift in range(1, size):
        hashes = hashes * _GOLDEN + words.values[shift : shift + len(hashes)]
    counts = np.maximum(words.lengths - size + 1, 0)
    return RaggedArray.of_spans(_mix_hashes(hashes), words.offsets[:-1], counts)


def build_shingle_sets(words: RaggedArray, size: int) -> RaggedArray:
    """Return each row's distinct n-gram hashes in ascending order.

    A non-empty row with fewer than ``size`` words is hashed as a single shingle.
    """
    shingles = ngrams(words, size)
    is_short = (words.lengths > 0) & (words.lengths < size)
    short_row_hashes = hash_spans(
        words.values.view(np.uint8),
        8 * words.offsets[:-1][is_short],
        8 * words.lengths[is_short],
    )
    values = np.insert(
        shingles.values, shingles.offsets[:-1][is_short], short_row_hashes
    )
    return RaggedArray(
        values, lengths_to_offsets(shingles.lengths + is_short)
    ).counted()[0]
