"""Encode texts with the tokenizers library, caching the token ids of each distinct word."""

import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillmark.llm.ragged import RaggedArray
from tillmark.llm.words import split_words

# Cache limits per executor process. When the cache is full, its least-used half is evicted.
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_BYTES = 1 << 25
# Uncached words are batched into lines, each word followed by a delimiter that is rare in text.
_LINE_WORDS, _DIVIDER = 32, "\x01"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, truncation or padding.

    If the tokenizer discards whitespace between words, a text's ids are the concatenation of its
    words' ids, which are cached. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = _MAX_CACHED_WORDS):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = remembered_words
        self._words = pa.array([], pa.binary())
        self._ids = self._ask([])
        self._uses = np.empty(0, np.int64)
        self._divider_ids = self._ask([_DIVIDER]).values
        self.works_by_word = self._drops_white_space()

    def _ask(self, texts: Sequence[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of_lists(
            pa.array([enc.ids for enc in encodings], pa.large_list(pa.uint32()))
        )

    def _ask_together(self, words: pa.Array) -> RaggedArray:
        """Return each word's ids. Tokenizing words in lines is much faster than one at a time."""
        word_list = words.cast(pa.string()).to_pylist()
        lines = (
            word_list[i : i + _LINE_WORDS]
            for i in range(0, len(word_list), _LINE_WORDS)
        )
        ids = self._ask([f" {_DIVIDER} ".join([*line, ""]) for line in lines]).values
        divider_indices = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(divider_indices) != len(word_list):
            return self._ask(word_list)
        return RaggedArray(
            np.delete(ids, divider_indices),
            np.append(0, divider_indices - np.arange(len(word_list))),
        )

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        probe = " in to  it 's\t1\n2 .\r\n.\vA\fb "
        text_ids, word_ids = (
            self._ask(texts).values for texts in ([probe], probe.split())
        )
        return np.array_equal(text_ids, word_ids)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.works_by_word:
            return self._ask(texts.fill_null("").to_pylist())
        words = split_words(texts)
        num_cached = len(self._words)
        # Cached words come first, so they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays(
            [self._words, words.as_binary()]
        ).dictionary_encode()
        self._words, word_indices = (
            dict_array.dictionary,
            dict_array.indices.to_numpy()[num_cached:],
        )
        self._ids = self._ids.followed_by(self._ask_together(self._words[num_cached:]))
        self._uses = np.pad(self._uses, (0, len(self._words) - num_cached))
        self._uses += np.bincount(word_indices, minlength=len(self._uses))
        encoded = self._ids.take(word_indices).joined(words.offsets)

        while len(self._words) > self._limit or self._words.nbytes > _MAX_CACHED_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        return encoded


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """Return the cached encoder reused by successive tasks in an executor process."""
    return WordEncoder(tokenizer_json)
