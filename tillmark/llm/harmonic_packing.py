"""Pack tokenised documents into fixed-length sequences with Harmonic bin packing (Lee, Lee, 1985).

A piece is in size class ``k`` if ``k`` pieces of its length fit in a sequence but ``k + 1`` do not.
Each class has one open sequence, which is closed as soon as it holds ``k`` pieces. No sorting or
searching is needed, so each worker packs independently in a single pass.

Harmonic packing alone can leave up to half of a sequence empty. To reduce padding, a document that
would underfill its slot is split: the head exactly fills a slot of the next class, and the tail
goes to a class with much smaller slots.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import CHUNK_BYTES, chunk_batches, map_batches, sanitized_text

_TOKEN_ID_DTYPE = np.dtype("<u4")
# A sequence id is the worker id shifted left by this many bits, plus a per-worker counter.
_WORKER_SHIFT = 32
# Closed sequences are emitted in batches of about this many tokens.
_BATCH_TOKENS = 1 << 19


class Piece(NamedTuple):
    """A slice of a document's packed token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _TOKEN_ID_DTYPE.itemsize

    def cut(self, lengths: Iterable[int]) -> Iterator["Piece"]:
        offset = 0
        for length in lengths:
            ids = self.ids[
                offset
                * _TOKEN_ID_DTYPE.itemsize : (offset + length)
                * _TOKEN_ID_DTYPE.itemsize
            ]
            yield Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)
            offset += length


def split_into_piece_lengths(
    n_tokens: int, capacity: int, tolerance: float
) -> Iterator[int]:
    """Yield piece lengths, splitting until the last wastes at most ``tolerance * n_tokens``."""
    n_full_sequences, remaining = divmod(n_tokens, capacity)
    yield from [capacity] * n_full_sequences
    while remaining:
        size_class = capacity // remaining
        within_tolerance = capacity / size_class - remaining <= tolerance * n_tokens
        length = remaining if within_tolerance else capacity // (size_class + 1)
        yield length
        remaining -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield bins of ``k`` pieces of size class ``k``, followed by bins of the leftover pieces."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    yield from _pack_leftovers(
        (p for size_class in sorted(open_bins) for p in open_bins[size_class]), capacity
    )


def _pack_leftovers(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill bins to capacity, leaving at most one partial bin per worker instead of per class."""
    current_bin, remaining = [], capacity
    for piece in pieces:
        for part in (
            piece.cut([remaining, piece.length - remaining])
            if piece.length > remaining
            else [piece]
        ):
            current_bin.append(part)
            remaining -= part.length
            if remaining == 0:
                yield current_bin
                current_bin, remaining = [], capacity
    if current_bin:
        yield current_bin


@dataclass(frozen=True)
class HarmonicPacker:
    """Tokenises each text with ``encode``, appends ``end_id`` and packs the ids into sequences.

    Every token belongs to exactly one piece. An empty or null text yields only ``end_id``, and
    duplicate rows are each packed. The ratio of padding to tokens stays near or below
    ``tolerance``. At a tolerance of 1, documents are split only if they exceed ``capacity`` or are
    among a worker's leftovers.

    Without ``lanes``, each task packs its input partition with no shuffle. A retried task must then
    receive its rows in the same order, as it does when reading a stored table. With ``lanes``, rows
    are first hash-partitioned across that many workers, which mixes the documents and makes the
    result independent of input partitioning and order.
    """

    encode: Callable[[pa.Array], RaggedArray]
    end_id: int
    capacity: int = 2048
    tolerance: float = 0.03
    lanes: int | None = None

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.tolerance < 0
            or (self.lanes is not None and self.lanes < 1)
        ):
            raise ValueError(
                "capacity and lanes must be positive, and tolerance not negative"
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, with its document offset, sequence offset and token ``ids``.

        Token ids are packed as little-endian u32. Sequence ids are unique but not consecutive.
        """

        def build_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
            offsets = accumulate((p.length for p in pieces), initial=0)
            for p, offset in zip(pieces, offsets, strict=False):
                yield p.doc_id, p.start, p.length, p.doc_tokens, sequence_id, offset, p.ids

        doc_fields = "doc_id long, start long, length long, doc_tokens long"
        return self._packed(
            docs, build_rows, f"{doc_fields}, sequence_id long, offset long, ids binary"
        )

    def sequences(self, docs: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return each sequence's ``n_tokens``, packed ``ids`` and ``pieces`` (for attention masks).

        A sequence is padded to ``capacity`` unless its length is a power of two.
        """
        pad_bytes = np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()

        def build_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
            n_tokens = sum(p.length for p in pieces)
            padding = (
                b""
                if n_tokens.bit_count() == 1
                else pad_bytes * (self.capacity - n_tokens)
            )
            spans = [(p.doc_id, p.start, p.length) for p in pieces]
            yield sequence_id, n_tokens, spans, b"".join(
                p.ids for p in pieces
            ) + padding

        pieces_field = "pieces array<struct<doc_id: long, start: long, length: long>>"
        return self._packed(
            docs,
            build_rows,
            f"sequence_id long, n_tokens long, {pieces_field}, ids binary",
        )

    def _by_worker(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        if self.lanes is None:
            return texts.select(F.spark_partition_id().alias("worker"), "*")
        row_hash = F.xxhash64("doc_id", "text")
        assigned = texts.select(
            F.pmod(row_hash, F.lit(self.lanes)).alias("worker"), "*"
        )
        return assigned.repartition(self.lanes, "worker").sortWithinPartitions(
            "worker", row_hash
        )

    def _cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Piece]]:
        end_bytes = np.array(self.end_id, _TOKEN_ID_DTYPE).tobytes()
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            worker_ids, doc_ids = (
                chunk[name].to_pylist() for name in ("worker", "doc_id")
            )
            encoded = self.encode(chunk["text"]).rows()
            for worker_id, doc_id, ids in zip(
                worker_ids, doc_ids, encoded, strict=True
            ):
                doc = Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    ids.astype(_TOKEN_ID_DTYPE).tobytes() + end_bytes,
                )
                for piece in doc.cut(
                    split_into_piece_lengths(doc.length, self.capacity, self.tolerance)
                ):
                    yield worker_id, piece

    def _packed(self, docs: DataFrame, build_rows: Callable, schema: str) -> DataFrame:
        def pack_partition(batches):
            for worker_id, pieces in groupby(self._cut(batches), itemgetter(0)):
                bins = pack_harmonic_bins(map(itemgetter(1), pieces), self.capacity)
                sequences = enumerate(bins, worker_id << _WORKER_SHIFT)
                while batch := list(
                    islice(sequences, _BATCH_TOKENS // self.capacity + 1)
                ):
                    yield zip(
                        *(row for seq in batch for row in build_rows(*seq)), strict=True
                    )

        return map_batches(self._by_worker(docs), pack_partition, schema)
