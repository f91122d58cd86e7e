"""Write and assemble web captures: the WARC request, response and metadata records of a fetch."""

from datetime import UTC, datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.documents import text_or_empty
from tillmark.llm.warc_files import (
    format_header_fields,
    serialize_record,
    write_records,
)
from tillmark.operators.graph import symmetrize_edges
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.operators.stacking import union_by_name
from tillmark.scratch import materialize, materialize_with_metric

PAGE_ID_FIELD = "page-id"
# Record types that contain or reference the fetched content.
_CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _make_record_id(page_col: str, role: str) -> Column:
    """Derive a deterministic id from the page's fields, so task retries write identical records."""
    hex_digest = F.md5(F.concat(F.col(f"{page_col}.name"), F.lit(role)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``name`` of each duplicate page to the ``original`` page that stores its payload."""
    large_pages = materialize(
        pages.where(F.octet_length("html") >= min_bytes).select("page", "digest")
    )
    originals = (
        large_pages.groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = lookup(large_pages, originals, ["digest"]).where("page != original")
    return materialize(duplicates.select("page.name", "original").distinct())


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    **options,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    ``pages`` must have ``page_id``, ``url`` and ``html``. The payload is the UTF-8 encoded HTML,
    with null treated as empty. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id is stored and the others become revisit records.

    The metadata record contains the page id unless it is null. Null URLs become ``about:blank``.
    Duplicate rows produce duplicate records. ``options`` are passed to ``write_records``.
    """
    url = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(quote(char))),
        "\r\n\t ",
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")),
    )
    page_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    hashed_pages = (
        pages.select(F.col("page_id").cast("long"), url, text_or_empty("html"))
        .toDF("page_id", "url", "html")
        .withColumn("digest", F.sha1("html"))
        .withColumn("page", F.struct("page_id", page_hash.alias("name"), "url"))
        .select("page", "page.name", "digest", "html")
    )
    with_originals = lookup(
        hashed_pages, _find_revisits(hashed_pages, min_revisit_bytes), ["name"], "left"
    )
    warc_date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    write_records(
        with_originals.select(_build_capture_records(warc_date).alias("records")),
        path,
        **options,
    )


def _build_capture_records(warc_date: Column) -> Column:
    url = F.col("page.url")
    is_revisit = F.isnotnull("original")
    content_id = _make_record_id("page", "content")
    content_record_type = F.when(is_revisit, "revisit").otherwise("response")

    def build_record(
        record_type: Column, record_id: Column, fields: dict, block: Column
    ) -> Column:
        common_fields = {
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
        }
        return serialize_record(
            {"WARC-Type": record_type, **common_fields, **fields}, block
        )

    def build_concurrent_record(
        record_type: str, media_type: str, block: Column
    ) -> Column:
        fields = {"WARC-Concurrent-To": content_id, "Content-Type": F.lit(media_type)}
        return build_record(
            F.lit(record_type), _make_record_id("page", record_type), fields, block
        )

    host, target = (
        F.regexp_extract(url, r"^\w+://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = F.format_string("GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", target, host)
    response = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    content_fields = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _make_record_id("original", "content"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    metadata = format_header_fields(
        {PAGE_ID_FIELD: F.col("page.page_id").cast("string")}
    )
    return F.array(
        build_concurrent_record(
            "request", "application/http; msgtype=request", request
        ),
        build_record(content_record_type, content_id, content_fields, response),
        build_concurrent_record("metadata", "application/warc-fields", metadata),
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each non-content ``record_id`` to the nearest content record via concurrent-to links.

    Runs a breadth-first search, one hop per iteration, over only the edges of unassigned records.
    """
    directed_edges = records.select("record_id", F.explode("concurrent_to")).toDF(
        "source", "target"
    )
    content_ids = records.where(
        F.col("record_type").isin(*_CONTENT_RECORD_TYPES)
    ).select("record_id")
    edges = symmetrize_edges(directed_edges)
    edges = materialize(
        lookup(edges, content_ids.toDF("source"), ["source"], "left_anti")
    )
    frontier = materialize(
        lookup(edges, content_ids.toDF("target"), ["target"], "left_semi")
        .groupBy("source")
        .agg(F.min("target").alias("capture_id"))
    )
    assignments = [frontier]
    while True:
        remaining_edges = lookup(
            edges, frontier.select("source"), ["source"], "left_anti"
        )
        edges, edge_count = materialize_with_metric(remaining_edges, F.count("*"))
        if edge_count == 0:
            break
        frontier = materialize(
            lookup(edges, frontier.toDF("target", "capture_id"), ["target"])
            .groupBy("source")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        if frontier.isEmpty():
            break
        assignments.append(frontier)
    return union_by_name(assignments).toDF("record_id", "capture_id")


def assemble_captures(records: DataFrame, row_records: int = 1000) -> DataFrame:
    """Group records by capture into ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` come from ``read_records`` and are nested as structs with all their current columns.
    They are materialized once before the joins, so drop the payloads if they are not needed.

    ``response`` is a response, revisit or resource record. Request and metadata records are matched
    to it through concurrent-to links, followed transitively in both directions and across archives.
    The nearest match is used, with ties broken by smallest id. An unmatched record forms its own
    capture with a null ``response``. Records are deduplicated by id, and other types are excluded.

    Each row holds up to roughly ``row_records`` records. A capture's first row has ``part`` 0;
    larger captures overflow into rows with higher part numbers and a null ``response``.
    """
    fallback_id = F.concat_ws("#", "archive", "position")
    records_with_ids = materialize(
        records.withColumn("record_id", F.coalesce("record_id", fallback_id))
    )

    def get_unique_records(*record_types: str) -> DataFrame:
        filtered = records_with_ids.where(F.col("record_type").isin(*record_types))
        packed = filtered.select("record_id", F.struct("*").alias("record"))
        order_by = ["record.archive", "record.position"]
        return top_n_per_group(packed, ["record_id"], order_by, 1).drop("place")

    def collect_by_type(record_type: str) -> Column:
        record = F.col("record")
        return F.sort_array(
            F.collect_list(F.when(record["record_type"] == record_type, record))
        )

    capture_ids = _resolve_capture_ids(records_with_ids)
    oversized = (
        capture_ids.groupBy("capture_id").count().where(F.col("count") > row_records)
    )
    part = F.zeroifnull(
        F.pmod(F.xxhash64("record_id"), F.ceil(F.col("count") / row_records))
    )
    concurrent_records = (
        get_unique_records("request", "metadata")
        .join(
            lookup(capture_ids, materialize(oversized), ["capture_id"], "left"),
            "record_id",
            "left",
        )
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            part.alias("part"),
        )
        .agg(
            collect_by_type("request").alias("requests"),
            collect_by_type("metadata").alias("metadata"),
        )
    )
    return (
        get_unique_records(*_CONTENT_RECORD_TYPES)
        .toDF("capture_id", "response")
        .withColumn("part", F.lit(0))
        .join(concurrent_records, ["capture_id", "part"], "full")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )


def resolve_revisits(captures: DataFrame, **fields: Column) -> DataFrame:
    """Add an ``original`` struct with ``fields`` from the capture that each revisit refers to.

    The struct is null for non-revisits and when the referenced capture is not in ``captures``.
    """
    original_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    first_parts = captures.where("part = 0")
    originals = first_parts.select(
        F.col("capture_id").alias("_referred"), original_struct.alias("original")
    )
    # Captures without a reference use their own id as the join key, to avoid skew on null keys.
    keyed_captures = captures.withColumn(
        "_referred", F.coalesce("response.refers_to", "capture_id")
    )
    return (
        lookup(keyed_captures, originals, ["_referred"], "left")
        .withColumn(
            "original", F.when(F.isnotnull("response.refers_to"), F.col("original"))
        )
        .drop("_referred")
    )
