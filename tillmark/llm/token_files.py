"""A compact binary file format for token ids, with random access.

File layout (all numbers are little-endian):

    blocks      the concatenated token ids of all documents, encoded with ``patched_blocks``
    index       a u64 start offset for each block, followed by the end offset of the last block
    documents   per document: its id as i64, a null flag byte (1 if the id is null), its length as u64
    footer      the block count and document count as u64, followed by the magic bytes ``PFR1``

The output folder's manifest lists the files in document order.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.files import Folder
from tillmark.llm.patched_blocks import IDS_PER_BLOCK, decode_blocks, encode_blocks
from tillmark.llm.ragged import RaggedArray, split_row_ranges, lengths_to_offsets
from tillmark.llm.task_files import (
    MANIFEST,
    make_attempt_file_name,
    new_file,
    prepare_output_folder,
    open_file,
)
from tillmark.llm.tasks import chunk_batches, map_batches, sanitized_text
from tillmark.llm.word_encoder import shared_encoder
from tillmark.operators.ordering import with_exclusive_running_total
from tillmark.operators.skew import get_shuffle_partitions

_MAGIC = b"PFR1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u8")])
_FOOTER_DTYPE = np.dtype([("blocks", "<u8"), ("documents", "<u8"), ("magic", "S4")])
_MANIFEST_SCHEMA = "part int, number int, file string, n_documents long, n_tokens long"
_READ_BATCH_IDS = 1 << 20


def write_token_stream(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[pa.Array, RaggedArray]],
    percentile: float,
) -> np.ndarray:
    """Write one file from chunks of document ids and token ids, and return its document table."""
    block_sizes = []
    documents = [np.empty(0, _DOCUMENT_DTYPE)]
    pending_ids = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        blocks = encode_blocks(ids, percentile)
        stream.write(blocks.values)
        block_sizes.append(blocks.lengths)

    for doc_ids, tokens in chunks:
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        fields = doc_ids.fill_null(0).to_numpy(), is_null_id, tokens.lengths
        documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        ids = np.concatenate((pending_ids, tokens.values))
        full_block_ids, pending_ids = np.split(
            ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
        )
        write_blocks(full_block_ids)
    write_blocks(pending_ids)

    index = lengths_to_offsets(np.concatenate(block_sizes))
    doc_table = np.concatenate(documents)
    footer = np.array((len(index) - 1, len(doc_table), _MAGIC), _FOOTER_DTYPE)
    for section in (index.astype("<u8"), doc_table, footer):
        stream.write(section.tobytes())
    return doc_table


class TokenFile:
    """Random-access token file reader. Only the block index and document table stay in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        end = source.size() - _FOOTER_DTYPE.itemsize
        if end < 0 or self._read(end, _FOOTER_DTYPE, 1)["magic"][0] != _MAGIC:
            raise ValueError("not a complete token file")
        num_blocks, num_documents, _ = self._read(end, _FOOTER_DTYPE, 1).item()
        end -= num_documents * _DOCUMENT_DTYPE.itemsize
        self._documents = self._read(end, _DOCUMENT_DTYPE, num_documents)
        self._index = self._read(
            end - 8 * (num_blocks + 1), np.dtype("<i8"), num_blocks + 1
        )
        self.starts = lengths_to_offsets(self._documents["n_tokens"])

    def _read(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block = start // IDS_PER_BLOCK
        index = self._index[first_block : -(-stop // IDS_PER_BLOCK) + 1]
        data = self._read(index[0], np.dtype(np.uint8), index[-1] - index[0])
        base_offset = first_block * IDS_PER_BLOCK
        return decode_blocks(RaggedArray(data, index - index[0]))[
            start - base_offset : stop - base_offset
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, RaggedArray]]:
        """Yield all documents as chunks of document ids, token offsets in the file and token ids."""
        for start, stop in split_row_ranges(self.starts, _READ_BATCH_IDS):
            entries = self._documents[start:stop]
            offsets = self.starts[start : stop + 1]
            doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["unnamed"].copy())
            yield doc_ids, offsets[:-1], RaggedArray(
                self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    percentile: float = 95,
    chunk_bytes: int = 1 << 22,
    file_chunks: int = 32,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids by ascending ``doc_id``, nulls last.

    Each file contains up to ``file_chunks`` chunks of ``chunk_bytes`` of text. An empty text encodes
    to just ``end_id``. Rows with the same ``doc_id`` are all written, with the text hash as a
    deterministic tiebreaker. ``path`` must not already contain a completed output.
    """
    folder = prepare_output_folder(docs.sparkSession, path)

    def encode_chunk(chunk: pa.RecordBatch) -> tuple[pa.Array, RaggedArray]:
        ids, offsets = shared_encoder(tokenizer_json).encode(chunk["text"])
        terminated = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
        return chunk["doc_id"], RaggedArray(*terminated)

    def write_partition(batches):
        chunks = map(encode_chunk, chunk_batches(batches, chunk_bytes))
        for file_index, first_chunk in enumerate(chunks):
            file_name = make_attempt_file_name(file_index, ".tokens")
            with new_file(folder, file_name) as stream:
                content = chain([first_chunk], islice(chunks, file_chunks - 1))
                doc_table = write_token_stream(stream, content, percentile)
            partition_id = TaskContext.get().partitionId()
            num_tokens = int(doc_table["n_tokens"].sum())
            yield [partition_id], [file_index], [file_name], [len(doc_table)], [
                num_tokens
            ]

    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, ``ids`` and ``file``.

    ``ids`` are packed as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, str(path)).path
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    files_df = with_exclusive_running_total(
        manifest, ["part", "number"], "n_tokens", "start"
    )

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as source:
                for doc_ids, starts, ids in TokenFile(source).documents():
                    file_names = pa.repeat(entry["file"], len(starts))
                    yield doc_ids, entry[
                        "start"
                    ] + starts, ids.lengths, ids.as_binary(), file_names

    partitioned_df = files_df.select("file", "start").repartition(
        get_shuffle_partitions(files_df)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary, file string"
    return map_batches(partitioned_df, read_partition, schema)
