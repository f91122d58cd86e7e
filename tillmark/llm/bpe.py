"""Byte-level BPE encoding and decoding, with precomputed token ids for frequent words.

Pre-tokens are counted across the corpus, and the most frequent are encoded once and compiled into
a minimal transducer. Spark distributes this file to each node, where tasks memory-map it. Unknown
pre-tokens fall back to the merge rules, so the token ids never depend on the lexicon.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.llm.byte_pieces import pretokenize
from tillmark.llm.documents import column
from tillmark.llm.merges import SHORT_PIECE_BYTES, MergeRules
from tillmark.llm.ragged import RaggedArray, split_row_ranges
from tillmark.llm.tasks import map_batches, map_texts, get_top_terms, count_terms
from tillmark.llm.transducer import Transducer, compile_transducer
from tillmark.scratch import create_process_scoped_file, materialize

_DECODE_BATCH_IDS = 1 << 19


def _pretokenize_texts(
    texts: pa.Array, special_tokens: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offset into it."""
    pretokens = pretokenize(texts, special_tokens)
    pretoken_bytes = RaggedArray(
        pretokens.data, np.append(pretokens.starts, len(pretokens.data))
    )
    return pretoken_bytes.as_binary(), pretokens.offsets


def _unpack_ids(ids: pa.Array) -> RaggedArray:
    if pa.types.is_list(ids.type):
        return RaggedArray.of_lists(ids.cast(pa.list_(pa.int32())))
    return RaggedArray.of_bytes(ids, "<u4")


def encode_texts(
    texts: pa.Array, rules: MergeRules, lexicon: Transducer
) -> RaggedArray:
    """Encode each text as token ids. ``lexicon`` must contain the special tokens of ``rules``."""
    pretokens, offsets = _pretokenize_texts(texts, list(rules.specials))
    dict_encoded = pretokens.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(
        RaggedArray.of_bytes(dict_encoded.dictionary)
    )
    ids = lexicon_ids.followed_by(
        rules.merge(dict_encoded.dictionary.filter(~in_lexicon))
    )
    row_indices = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    return ids.take(row_indices[dict_encoded.indices.to_numpy()]).joined(offsets)


def decode_ids(ids: RaggedArray, rules: MergeRules) -> list[str]:
    return [row.tobytes().decode(errors="replace") for row in rules.spell(ids).rows()]


def compile_lexicon(words: pa.Array, rules: MergeRules) -> bytes:
    """Build a serialized transducer that maps ``words`` and the special tokens to token ids."""
    ids = (tuple(row.tolist()) for row in rules.merge(words).rows())
    special_ids = {token: (token_id,) for token, token_id in rules.specials.items()}
    return compile_transducer(
        dict(zip(words.to_pylist(), ids, strict=True)) | special_ids
    )


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder matching the tokenizers library, with no tokens added or skipped.

    Special token strings encode to their token ids. Empty or null text produces no ids.
    """

    rules: MergeRules
    lexicon_name: str

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, tokenizer_json: str, lexicon_words=1 << 17
    ) -> Self:
        """Compile and distribute the ``lexicon_words`` most frequent pre-tokens in ``docs``."""
        rules = MergeRules(tokenizer_json)
        spark = docs.sparkSession
        special_tokens = list(rules.specials)

        def extract_short_pretokens(texts):
            pretokens, _ = _pretokenize_texts(texts, special_tokens)
            return pretokens.filter(
                pc.less_equal(pc.binary_length(pretokens), SHORT_PIECE_BYTES)
            )

        counts = materialize(count_terms(docs, extract_short_pretokens, "binary"))
        words = get_top_terms(counts, lexicon_words)["term"]
        path = create_process_scoped_file(
            spark, ".lexicon", compile_lexicon(words, rules)
        )
        spark.sparkContext.addFile(path)
        return cls(rules, posixpath.basename(path))

    def ids_of(self, texts: pa.Array) -> RaggedArray:
        """Encode a batch of texts as token ids within a Spark task."""
        return encode_texts(
            texts, self.rules, Transducer(SparkFiles.get(self.lexicon_name))
        )

    def encode(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        packed=False,
        decoded=False,
    ) -> DataFrame:
        """Tokenize each row into ``n_tokens`` and ``ids``.

        ``ids`` is an array, or little-endian u32 bytes if ``packed`` is set. With ``decoded``, the
        ids are also decoded into ``text``. This uses one Python process per task, whereas chaining
        ``decode`` would require a second.
        """

        def encode_batch(texts):
            ids = self.ids_of(texts)
            signed_ids = ids.with_values(ids.values.view(np.int32))
            columns = [
                ids.lengths,
                ids.as_binary() if packed else signed_ids.as_lists(),
            ]
            return [*columns, decode_ids(ids, self.rules)] if decoded else columns

        schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return map_texts(
            docs, encode_batch, f"{schema}, text string" if decoded else schema, carry
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` (array or packed) into ``text``, replacing that column if it exists.

        Null is treated as empty, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        input_df = encoded.select(
            *(column(name) for name in encoded.columns if name.lower() != "text")
        )
        schema = StructType([*input_df.schema, StructField("text", StringType())])

        def decode_batches(batches):
            for batch in batches:
                for start, stop in split_row_ranges(
                    _unpack_ids(batch["ids"]).offsets, _DECODE_BATCH_IDS
                ):
                    chunk = batch[start:stop]
                    yield *chunk.columns, decode_ids(
                        _unpack_ids(chunk["ids"]), self.rules
                    )

        return map_batches(input_df, decode_batches, schema)
