r"""Vectorized pre-tokenization for byte-level BPE.

Splits text into pre-tokens, the units within which merges apply. Boundaries match the regex below
and are computed for a whole batch from the character class of each byte and its neighbours:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillmark.llm.ragged import RaggedArray
from tillmark.llm.words import WordSpans, translate_bytes

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LOOKAHEAD = 4


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point as a letter, number, other symbol or whitespace.

    Checks whether it shares a pre-token with a letter, digit or punctuation mark. This defers to
    the tokenizers library because Unicode versions differ on what counts as a letter.
    """
    split_text = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = (len(split_text(sample + chr(code_point))) == 1 for sample in "a1!")
    return next(
        (char_class for char_class, is_match in enumerate(class_matches) if is_match),
        _SPACE,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of ``data``, which must be valid UTF-8."""
    byte_classes = translate_bytes(
        data, bytes(map(_classify_code_point, range(128))).ljust(256)
    )
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    utf32_bytes = data[non_ascii_offsets].tobytes().decode().encode("utf-32-le")
    code_points, inverse = np.unique(
        np.frombuffer(utf32_bytes, "<u4"), return_inverse=True
    )
    char_classes = np.array(
        [_classify_code_point(cp) for cp in code_points.tolist()], np.uint8
    )[inverse]
    byte_classes[non_ascii_offsets] = char_classes[
        np.cumsum(data[non_ascii_offsets] >= 0xC0) - 1
    ]
    return byte_classes


def _find_special_token_spans(
    texts: RaggedArray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the start and stop offsets of special tokens, using leftmost-longest matching."""
    raw = texts.values.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    )
    if not present_tokens:
        return np.empty((0, 2), int)
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_bounds = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(raw, *bounds)
    ]
    return np.array(spans, int).reshape(-1, 2)


def pretokenize(texts: pa.Array, special_tokens: Sequence[bytes] = ()) -> WordSpans:
    """Split each text into pre-tokens that cover every byte.

    Each special token is its own pre-token, and the text on either side is split independently.
    """
    raw = RaggedArray.of_bytes(texts)
    data = np.pad(raw.values, (0, _LOOKAHEAD))
    byte_classes = _classify_bytes(data)
    special_spans = _find_special_token_spans(raw, special_tokens)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[np.append(raw.offsets, special_spans)] = True

    # Start a pre-token at each class change, but keep a space attached to what follows it.
    is_start = is_boundary.copy()
    class_changes = byte_classes[1:] != byte_classes[:-1]
    is_start[1:] |= class_changes & (data[:-1] != ord(" "))

    # Split off the last character of a whitespace run that is followed by non-whitespace.
    last_space_offsets = np.flatnonzero(
        class_changes & (byte_classes[:-1] == _SPACE) & ~is_boundary[1:]
    )
    while (is_continuation := data[last_space_offsets] & 0xC0 == 0x80).any():
        last_space_offsets -= is_continuation
    is_start[last_space_offsets] = True

    # Join a pre-token's leading apostrophe to a contraction suffix, and split right after it.
    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        suffix_offsets = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
        byte_matches = (data[suffix_offsets] == list(suffix)) & ~is_boundary[
            suffix_offsets
        ]
        match_offsets = suffix_offsets[byte_matches.all(axis=1)]
        is_start[match_offsets[:, 0]], is_start[match_offsets[:, -1] + 1] = False, True

    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    splits = np.flatnonzero(is_start[: len(raw.values) + 1])
    return WordSpans(
        raw.values, splits[:-1], np.diff(splits), np.searchsorted(splits, raw.offsets)
    )
