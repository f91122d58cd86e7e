"""Read and write WARC archives (ISO 28500).

Python tasks only frame, compress and decompress records. Headers are built and parsed with
column expressions.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.files import Folder
from tillmark.llm.task_files import (
    MANIFEST,
    make_attempt_file_name,
    new_file,
    prepare_output_folder,
    open_file,
)
from tillmark.llm.tasks import CHUNK_BYTES, map_batches

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 24
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})\s", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def format_header_fields(fields: Mapping[str, Column]) -> Column:
    """Format ``fields`` as ``Name: value`` lines, omitting those with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def serialize_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record from its header ``fields`` and a string or binary ``block``."""
    header = format_header_fields(
        {**fields, "Content-Length": F.octet_length(block).cast("string")}
    )
    parts = F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), block, F.lit("\r\n\r\n")
    return F.concat(*(part.cast("binary") for part in parts))


def write_records(
    rows: DataFrame, path: str, file_bytes: int = 1 << 30, compress_level: int = 1
) -> None:
    """Write one gzip member per record, keeping each row's ``records`` in the same archive.

    Archives roll over once they reach ``file_bytes``. ``path`` must not contain completed output.
    """
    folder = prepare_output_folder(rows.sparkSession, path)

    def write_partition(batches):
        groups = (group.as_py() for batch in batches for group in batch["records"])
        for file_index, first_group in enumerate(groups):
            file_name = make_attempt_file_name(file_index, ".warc.gz")
            bytes_written = 0
            record_count = 0
            with new_file(folder, file_name) as stream:
                for records in chain([first_group], groups):
                    members = (
                        zlib.compress(record, compress_level, _GZIP_WBITS)
                        for record in records
                    )
                    bytes_written += stream.write(b"".join(members))
                    record_count += len(records)
                    if bytes_written >= file_bytes:
                        break
            yield [file_name], [record_count], [bytes_written]

    manifest = map_batches(
        rows.select("records"),
        write_partition,
        "file string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def _iter_records(
    stream: io.BufferedIOBase,
) -> Iterator[tuple[bytes, bytes | None, bytes]]:
    """Yield each record's WARC header, HTTP header (``None`` if absent) and payload."""
    while header := stream.readline(_MAX_HEADER_BYTES):
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {header[:20]!r}")
        while (line := stream.readline(_MAX_HEADER_BYTES - len(header))) not in (
            b"\r\n",
            b"\n",
        ):
            if not line:
                raise ValueError("a record's header does not end")
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no Content-Length")
        block = _read_exactly(stream, int(length_match[1]))
        if _HTTP_CONTENT_TYPE.search(header):
            separator = _BLANK_LINE.search(block)
            yield header, block[: separator.start()], block[separator.end() :]
        else:
            yield header, None, block


def _read_exactly(stream: io.BufferedIOBase, num_bytes: int) -> bytes:
    """Read ``num_bytes`` in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while num_bytes and (chunk := stream.read(min(num_bytes, CHUNK_BYTES))):
        chunks.append(chunk)
        num_bytes -= len(chunk)
    if num_bytes:
        raise ValueError("a record is cut short")
    return b"".join(chunks)


def _iter_archive_rows(path: str) -> Iterator[tuple]:
    with io.BufferedReader(open_file(path), CHUNK_BYTES) as source:
        stream = gzip.open(source) if source.peek(2).startswith(_GZIP_MAGIC) else source
        position = 0
        try:
            for record in _iter_records(stream):
                yield path, position, None, *record
                position += 1
        # Storage errors are deliberately not caught: the task must fail so that it is retried.
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield path, position, str(error), b"", None, b""


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _iter_archive_rows(path):
            rows.append(row)
            buffered_bytes += len(row[-3]) + len(row[-1])
            if buffered_bytes >= CHUNK_BYTES:
                yield list(map(list, zip(*rows, strict=True)))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows, strict=True)))


def _list_archive_paths(spark: SparkSession, path: str) -> DataFrame:
    """List archives from the manifest if present, else all under ``path``, partitioned by size."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    discovered_paths = spark.read.load(str(path), "binaryFile", **options).select(
        "path"
    )
    folder = Folder(spark, str(path))
    if not folder.holds(MANIFEST):
        return discovered_paths
    manifest = spark.read.schema("file string").parquet(f"{folder.path}/{MANIFEST}")
    paths = manifest.select(F.concat(F.lit(f"{folder.path}/"), "file").alias("path"))
    return paths.repartition(max(manifest.count(), 1))


def extract_header_values(header: Column | str, name: str) -> Column:
    """Extract all values of the header field ``name``, matched case-insensitively."""
    pattern = rf"\n(?i:{name}):[ \t]*((?:[^\r\n]*\S)?)"
    return F.regexp_extract_all(F.concat(F.lit("\n"), header), F.lit(pattern), 1)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped archives under ``path``, one row per record.

    ``payload`` is the raw block after its HTTP header, and ``header`` is the full WARC header.
    Archives are streamed, so they can be any size. A corrupt archive yields the records before the
    corruption, followed by a row containing only the location and the error in ``problem``.
    """
    raw_records = map_batches(
        _list_archive_paths(spark, path),
        _read_archives,
        "archive string, position long, problem string, header binary, http binary, payload binary",
    )

    def decode_utf8(name: str) -> Column:
        return F.make_valid_utf8(F.col(name).cast("string"))

    def get_header_value(name: str) -> Column:
        return F.get(extract_header_values("header", name), 0)

    # Unfold header values that continue on indented lines.
    unfolded = raw_records.withColumn(
        "header", F.regexp_replace(decode_utf8("header"), r"\r?\n[ \t]+", " ")
    )
    return unfolded.select(
        get_header_value("WARC-Record-ID").alias("record_id"),
        F.lower(get_header_value("WARC-Type")).alias("record_type"),
        get_header_value("WARC-Target-URI").alias("target_uri"),
        F.try_to_timestamp(get_header_value("WARC-Date")).alias("date"),
        extract_header_values("header", "WARC-Concurrent-To").alias("concurrent_to"),
        get_header_value("WARC-Refers-To").alias("refers_to"),
        "header",
        decode_utf8("http").alias("http_header"),
        "payload",
        "archive",
        "position",
        "problem",
    )
