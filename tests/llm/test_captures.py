"""Test WARC round trips and grouping of records into captures. All records are synthetic."""

import gzip
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import LONG_TEXT, documents, values
from tillmark.llm.captures import archive_pages, assemble_captures, resolve_revisits
from tillmark.llm.warc_files import read_records
from tillmark.scratch import materialize

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def make_warc_record(
    record_type, record_id, *concurrent_ids, block=b"", content_type="text/plain"
):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n  <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}> " for concurrent_id in concurrent_ids
    ]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_pages_df(spark, ids, urls, payloads):
    docs = documents(spark, payloads, ids, url=urls, page=urls, digest=urls)
    return docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def test_records_join_in_either_direction_and_across_archives(
    spark, tmp_path, spread_out
):
    first_archive = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "ask1", "got1"),
        make_warc_record("response", "got2", "ask2"),
        make_warc_record("metadata", "note2", "ask2"),
        make_warc_record("request", "lost", "missing"),
        make_warc_record("resource", "alone"),
    ]
    second_archive = [
        make_warc_record("response", "got1"),
        make_warc_record("response", "got1"),
        make_warc_record("request", "ask2"),
        make_warc_record("metadata", "note1b", "ask1", "got1"),
        make_warc_record("metadata", "note1a", "got1"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive))
    )
    captures = assemble_captures(read_records(spark, tmp_path))
    id_columns = (
        F.col(f"{name}.record_id").alias(name)
        for name in ("response", "requests", "metadata")
    )
    assert values(captures, *id_columns) == [
        ("<alone>", [], []),
        ("<got1>", ["<ask1>"], ["<note1a>", "<note1b>"]),
        ("<got2>", ["<ask2>"], ["<note2>"]),
        (None, ["<lost>"], []),
    ]


def test_records_join_nearest_response_transitively(spark, tmp_path, spread_out):
    chain = ["got1", *(f"note{i}" for i in range(1, 8)), "got2"]
    records = [
        make_warc_record("response", "got1"),
        make_warc_record("response", "got2", "note7"),
    ]
    records += [
        make_warc_record("metadata", chain[i], chain[i - 1]) for i in range(1, 8)
    ]
    records += [make_warc_record("request", "far", "note4")]
    records += [
        make_warc_record("request", "ring1", "ring2"),
        make_warc_record("request", "ring2", "ring1"),
    ]
    (tmp_path / "chain.warc").write_bytes(b"".join(records))
    captures = assemble_captures(read_records(spark, tmp_path))
    id_columns = (
        F.col(f"{name}.record_id").alias(name)
        for name in ("response", "requests", "metadata")
    )
    assert values(captures, *id_columns) == [
        ("<got1>", ["<far>"], ["<note1>", "<note2>", "<note3>", "<note4>"]),
        ("<got2>", [], ["<note5>", "<note6>", "<note7>"]),
        (None, ["<ring1>"], []),
        (None, ["<ring2>"], []),
    ]


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = [
        make_warc_record("metadata", f"note{i}", "got") for i in range(390)
    ]
    (tmp_path / "crowded.warc").write_bytes(
        b"".join([make_warc_record("response", "got"), *metadata_records])
    )
    captures = assemble_captures(read_records(spark, tmp_path), row_records=100)
    rows = values(
        captures, "part", "capture_id", "response.record_id", F.size("metadata")
    )
    assert [row[:3] for row in rows] == [
        (i, "<got>", None if i else "<got>") for i in range(4)
    ]
    assert sum(row[3] for row in rows) == 390 and max(row[3] for row in rows) < 130


def test_corruption_is_reported_after_valid_records(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n\xff\r\n\r\nWARC/1.0\r\n"
    valid_record = make_warc_record(
        "response", "fine", block=block, content_type="application/http"
    )
    corrupt_files = {
        "cut.warc": valid_record + valid_record[:-9],
        "endless.warc": valid_record + valid_record[:30],
        "noise.warc": valid_record + b"not a record",
        "unsized.warc": valid_record + b"WARC/1.0\r\n\r\n",
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-30]
    )
    records = read_records(spark, tmp_path)
    rows = values(records, "position", "http_header", "payload", F.isnotnull("problem"))
    valid_row = (0, "HTTP/1.1 200 OK\r\nA: b", b"\xff\r\n\r\nWARC/1.0\r\n", False)
    assert rows == [valid_row] * 5 + [(1, None, b"", True)] * 5


def test_pages_round_trip_and_large_duplicates_become_revisits_of_highest_id(
    spark, tmp_path, spread_out
):
    large = "é" * 500
    small = "x" * 999
    record_like = "a\r\n\r\nWARC/1.1\r\n\0"
    payloads = [large, large, large, small, small, None, record_like, LONG_TEXT, large]
    urls = [f"http://site.example/{i}" for i in range(7)] + [
        "a b\r\nWARC-Type: fake",
        None,
    ]
    pages = make_pages_df(spark, [*range(8), None], urls, payloads)
    archive_pages(
        pages.union(pages.where("page_id IN (0, 2)")),
        tmp_path,
        CAPTURE_TIME,
        file_bytes=1500,
    )

    captures = materialize(assemble_captures(read_records(spark, tmp_path)))
    resolved_df = resolve_revisits(captures, url=F.col("response.target_uri"))
    actual = values(
        resolved_df,
        F.nullif(F.col("metadata")[0]["payload"].cast("string"), F.lit("")),
        "response.target_uri",
        F.col("response.payload").cast("string"),
        "original.url",
        F.size("requests"),
        F.unix_seconds("response.date"),
    )
    metadata = [*(f"page-id: {i}\r\n" for i in range(8)), None]
    uris = [*urls[:7], "a%20b%0D%0AWARC-Type:%20fake", "about:blank"]
    stored = [
        ("", urls[2]) if i in (0, 1, 8) else (payloads[i] or "", None) for i in range(9)
    ]
    assert actual == [
        (metadata[i], uris[i], *stored[i], 1, CAPTURE_TIME.timestamp())
        for i in range(9)
    ]
    assert len(list(tmp_path.glob("*.warc.gz"))) > 3


def test_each_record_is_gzip_member_with_correct_content_length(spark, tmp_path):
    archive_pages(
        make_pages_df(spark, [1], ["https://site.example/a?b#c"], ["é"]),
        tmp_path,
        CAPTURE_TIME,
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    remaining, blocks = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        assert re.search(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>", header)
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        blocks.append(block[:-4])
        remaining = decompressor.unused_data
    assert blocks[0] == b"GET /a?b HTTP/1.1\r\nHost: site.example\r\n\r\n"
    assert (
        blocks[1].endswith("Content-Length: 2\r\n\r\né".encode()) and len(blocks) == 3
    )


def test_empty_input_yields_no_captures_and_output_cannot_be_overwritten(
    spark, tmp_path
):
    empty_df = make_pages_df(spark, [], [], [])
    archive_pages(empty_df, tmp_path, CAPTURE_TIME)
    assert assemble_captures(read_records(spark, tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        archive_pages(empty_df, tmp_path, CAPTURE_TIME)
