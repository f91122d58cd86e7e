"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix within one bytearray, with a sentinel inserted
before each segment. An in-place rotation (three reversals) then moves the suffix before the middle
(PSM) or to the front (SPM). Undoing the rotation and removing the sentinels restores the exact text.

All random choices derive from a hash of the document id, so they are stable across tasks and runs.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillmark.llm.documents import column, text_or_empty
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import CHUNK_BYTES, chunk_batches, map_batches, sanitized_text

PLAIN, PSM, SPM = "plain", "psm", "spm"

_TRANSFORMED_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)
_RESTORED_SCHEMA = "restored string"


@dataclass(frozen=True)
class FimSettings:
    """FIM settings: ``percent`` of documents are transformed, and ``spm_percent`` of those use SPM.

    ``sentinels`` mark the prefix, middle and suffix. A sentinel must not contain or overlap another
    or overlap itself, since a false match could then span a segment's end and a sentinel's start.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[bytes, bytes, bytes] = (b"<P>", b"<M>", b"<S>")

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("shares must be between 0 and 100 percent")
        is_nested = any(
            sentinel in other for sentinel, other in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            other.startswith(sentinel[offset:])
            for sentinel, other in product(self.sentinels, repeat=2)
            for offset in range(1, len(sentinel))
        )
        if len(self.sentinels) != 3 or is_nested or has_overlap:
            raise ValueError(
                f"expected three sentinels that cannot overlap, not {self.sentinels}"
            )

    def draws(self, doc_id: str) -> tuple[int, int, int, int]:
        """Hash the seed and id into four integers: two for split points and two for the format."""
        return struct.unpack_from(
            ">4I", sha256(f"{self.seed}:{doc_id}".encode()).digest()
        )


def rotate_in_place(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:pivot], view[pivot:], view[start:]):
        block[:] = block[::-1]


def apply_fim_format(
    buffer: bytearray,
    split_offsets: Sequence[int],
    fim_format: str,
    sentinels: Sequence[bytes],
) -> None:
    """Convert the text in ``buffer`` to ``fim_format`` in place.

    ``split_offsets`` are the byte offsets at which the middle and suffix start.
    """
    for offset, sentinel in reversed(
        list(zip((0, *split_offsets), sentinels, strict=True))
    ):
        buffer[offset:offset] = sentinel
    middle_start = len(sentinels[0]) + split_offsets[0]
    suffix_start = len(sentinels[0]) + len(sentinels[1]) + split_offsets[1]
    rotate_in_place(buffer, middle_start if fim_format == PSM else 0, suffix_start)


def undo_fim_format(
    buffer: bytearray, fim_format: str | None, sentinels: Sequence[bytes]
) -> bool:
    """Undo ``apply_fim_format`` in place and return whether it succeeded.

    PSM and SPM require each sentinel to occur exactly once, in the order given by ``fim_format``.
    """
    if fim_format not in (PSM, SPM):
        return fim_format == PLAIN
    prefix_start, middle_start, suffix_start = map(buffer.find, sentinels)
    first, second = (
        (prefix_start, suffix_start)
        if fim_format == PSM
        else (suffix_start, prefix_start)
    )
    if not 0 == first < second < middle_start or any(
        buffer.count(s) > 1 for s in sentinels
    ):
        return False
    rotate_in_place(
        buffer, suffix_start, middle_start if fim_format == PSM else prefix_start
    )
    for offset, sentinel in reversed([(buffer.find(s), s) for s in sentinels]):
        del buffer[offset : offset + len(sentinel)]
    return True


def _find_boundaries(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return per-byte masks marking the character starts and token starts in each text."""
    is_char_start = texts.values & 0xC0 != 0x80
    is_letter = (texts.values | 0x20) - np.uint8(ord("a")) < 26
    follows_letter = np.append(False, is_letter)
    follows_letter[texts.offsets] = False
    is_token_start = is_char_start & ~(is_letter & follows_letter[:-1])
    return texts.with_values(is_char_start), texts.with_values(is_token_start)


def _transform_texts(
    doc_ids: pa.Array, texts: pa.Array, settings: FimSettings
) -> Iterator[tuple]:
    encoded = RaggedArray.of_bytes(texts)
    texts_and_masks = (array.rows() for array in (encoded, *_find_boundaries(encoded)))
    for doc_id, text, is_char_start, is_token_start in zip(
        doc_ids.to_pylist(), *texts_and_masks, strict=True
    ):
        buffer, token_starts = bytearray(text), np.flatnonzero(is_token_start)
        *split_draws, selection_draw, format_draw = settings.draws(doc_id)
        is_selected = selection_draw % 100 < settings.percent
        if not (buffer and is_selected) or any(s in buffer for s in settings.sentinels):
            yield len(token_starts), PLAIN, None, None, buffer
            continue
        fim_format = SPM if format_draw % 100 < settings.spm_percent else PSM
        split_indices = sorted(draw % (len(token_starts) + 1) for draw in split_draws)
        middle_start, suffix_start = (
            int(token_starts[i]) if i < len(token_starts) else len(buffer)
            for i in split_indices
        )
        apply_fim_format(
            buffer, (middle_start, suffix_start), fim_format, settings.sentinels
        )
        lengths = map(
            np.count_nonzero,
            (is_char_start[:middle_start], is_char_start[middle_start:suffix_start]),
        )
        yield len(token_starts), fim_format, *lengths, buffer


def _to_string_array(buffers: Sequence[bytearray | None]) -> pa.Array:
    return pa.array(buffers, pa.binary()).cast(pa.string())


def _restore_texts(
    outputs: pa.Array, formats: Sequence[str | None], settings: FimSettings
) -> pa.Array:
    buffers = zip(
        map(bytearray, RaggedArray.of_bytes(outputs).rows()), formats, strict=True
    )
    sentinels = settings.sentinels
    return _to_string_array(
        [buf if undo_fim_format(buf, fmt, sentinels) else None for buf, fmt in buffers]
    )


def fill_in_middle(
    docs: DataFrame,
    settings: FimSettings = FimSettings(),
    carry: Sequence[str] = ("doc_id",),
    restored: bool = False,
) -> DataFrame:
    """Apply FIM and return the ``carry`` columns, token count ``n``, ``form`` and ``output`` text.

    A token is a run of ASCII letters or any other single character, and splits fall on token
    boundaries. ``prefix_chars`` and ``middle_chars`` are segment lengths in code points, or null
    for plain (untransformed) text. Text that is empty, null or already contains a sentinel stays
    plain. Rows with the same id, including null, get the same random draws. Output columns replace
    ``carry`` columns of the same name.

    With ``restored``, each output is also restored in the same pass. No shuffle is required.
    """
    result_schema = StructType.fromDDL(
        f"{_TRANSFORMED_SCHEMA}, {_RESTORED_SCHEMA}"
        if restored
        else _TRANSFORMED_SCHEMA
    )
    passthrough_cols = [
        column(name) for name in carry if name.lower() not in result_schema.names
    ]
    input_df = docs.select(*passthrough_cols, text_or_empty("doc_id"), sanitized_text())

    def transform_batches(batches):
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            *passthrough_arrays, doc_ids, texts = chunk.columns
            token_counts, formats, *lengths, buffers = zip(
                *_transform_texts(doc_ids, texts, settings), strict=True
            )
            outputs = _to_string_array(buffers)
            restored_arrays = (
                [_restore_texts(outputs, formats, settings)] if restored else []
            )
            yield *passthrough_arrays, token_counts, formats, *lengths, outputs, *restored_arrays

    return map_batches(
        input_df,
        transform_batches,
        StructType([*input_df.schema.fields[:-2], *result_schema]),
    )


def restore(transformed: DataFrame, settings: FimSettings = FimSettings()) -> DataFrame:
    """Add or replace ``restored``, the original text recovered from only ``output`` and ``form``.

    The result is null if the format is unknown or the output does not match it. A null output is
    treated as empty.
    """
    passthrough_cols = [
        column(name) for name in transformed.columns if name.lower() != "restored"
    ]
    input_df = transformed.select(*passthrough_cols, text_or_empty("output"))

    def restore_batches(batches):
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            *passthrough_arrays, outputs = chunk.columns
            yield *passthrough_arrays, _restore_texts(
                outputs, chunk["form"].to_pylist(), settings
            )

    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(_RESTORED_SCHEMA)]
    )
    return map_batches(input_df, restore_batches, schema)
