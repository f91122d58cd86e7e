"""The vocabulary and merge rules of a byte-level BPE tokenizer."""

import heapq
import json
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tillmark.llm.ragged import RaggedArray, lengths_to_offsets

# Pieces up to this length are merged in a vectorized batch; longer ones would stall the batch.
SHORT_PIECE_BYTES = 48


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else a code point from 256."""
    fallbacks = iter(range(256, 512))
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if visible else next(fallbacks))
        for byte, visible in enumerate(visible_mask)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or any(map(model.get, unsupported))
        or any(
            tok["lstrip"] or tok["rstrip"] or tok["single_word"]
            for tok in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class MergeRules:
    """Encodes pieces as token ids by applying BPE merges in rank order, leftmost first on ties."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        self.specials = {
            tok["content"].encode(): tok["id"] for tok in spec["added_tokens"]
        }
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs], int)

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {idx: tok for tok, idx in self.specials.items()}
        id_to_bytes |= {
            idx: bytes(map(char_to_byte.get, tok))
            for tok, idx in vocab.items()
            if idx not in id_to_bytes
        }
        # The extra trailing entry is empty and is used for out-of-vocabulary ids.
        token_bytes = [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 2)]
        self._spellings = RaggedArray.of_bytes(pa.array(token_bytes))

    def spell(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes, skipping unknown ids."""
        clipped_ids = np.minimum(
            ids.values.view(np.uint32), self._spellings.row_count - 1
        )
        return self._spellings.take(clipped_ids).joined(ids.offsets)

    def merge(self, pieces: pa.Array) -> RaggedArray:
        """Encode each non-empty piece as token ids."""
        piece_bytes = RaggedArray.of_bytes(pieces)
        symbols = piece_bytes.with_values(self._byte_ids[piece_bytes.values])
        is_short = piece_bytes.lengths <= SHORT_PIECE_BYTES
        short_indices = np.flatnonzero(is_short)
        results = list(
            self._merge_side_by_side(symbols.take(short_indices), short_indices)
        )
        for i in np.flatnonzero(~is_short):
            ids = self._merge_long(
                symbols.values[symbols.offsets[i] : symbols.offsets[i + 1]]
            )
            results.append((ids, np.full(len(ids), i)))
        ids, row_indices = (
            np.concatenate(arrays) for arrays in zip(*results, strict=True)
        )
        return RaggedArray.of_owned(
            ids.astype(np.uint32), row_indices, piece_bytes.row_count
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or one past the last rank if no rule matches."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_side_by_side(self, pieces: RaggedArray, row_indices: np.ndarray):
        """Apply one merge per piece per pass; yield the ids and row indices of finished pieces."""
        no_merge_rank, (symbols, offsets) = len(self._pairs), pieces
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while True:
            ranks[offsets[1:] - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            is_active = best_merges >> 32 < no_merge_rank
            lengths = np.diff(offsets)
            keep_mask = is_active.repeat(lengths)
            yield symbols[~keep_mask], row_indices[~is_active].repeat(
                lengths[~is_active]
            )
            if not is_active.any():
                return

            positions = best_merges[is_active] & 0xFFFFFFFF
            symbols[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            local_positions = positions - offsets[:-1][is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            row_indices = row_indices[is_active]
            offsets = lengths_to_offsets(lengths[is_active] - 1)
            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            changed = np.append(
                offsets[:-1] + local_positions, offsets[:-1] + local_positions - 1
            )
            ranks[changed] = self._ranks(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Merge a single piece in near-linear time using a min-heap of adjacent pairs."""
        tombstone = -1
        symbols = [*piece.tolist(), tombstone]
        next_pos = list(range(1, len(piece) + 2))
        prev_pos = list(range(-1, len(piece)))

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        ranks = self._ranks(piece[:-1], piece[1:]).tolist()
        heap = sorted(
            (rank, i) for i, rank in enumerate(ranks) if rank < len(self._pairs)
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self._merged[rank]), tombstone
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for changed in (prev_pos[pos], pos):
                if changed >= 0 and (rank := get_pair_rank(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return np.array([symbol for symbol in symbols if symbol != tombstone])
