"""Sort each document's shingles by global document frequency, rarest first.

To compute corpus-wide frequencies, documents are hash-partitioned into *lanes* of bounded size.
Each lane counts its shingles locally and sends frequency requests to *buckets* of the hash space.
Each bucket sums the partial counts and responds to every requesting lane with one byte per
shingle. A shingle that occurs in every document therefore costs one entry per lane, and the
shuffle carries packed arrays of about four bytes per shingle instead of one row per shingle.

The bucket count equals the lane count, so in a large corpus each request would be tiny. Requests
are then routed through *relays*, each of which pre-aggregates the requests from a group of lanes
for one region of the hash space. With n lanes, each sends sqrt(n) arrays; the order is unchanged.
"""

from fractions import Fraction
from functools import partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.llm.documents import row_key, text_or_empty
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.tasks import ship_library
from tillmark.llm.words import build_shingle_sets, split_words
from tillmark.operators.skew import lookup, get_shuffle_partitions, top_n_per_group

# Per-row overhead added to the text size, so that a lane of empty texts is still bounded.
_ROW_BYTES = 64
# Frequencies are log-quantized with this many steps per doubling; 127 steps fit in a token.
_STEPS_PER_DOUBLING = 3
# Relays justify their extra shuffle once a request covers less text than this (about ten shingles).
_QUESTION_BYTES = 64

_REQUEST_SCHEMA = "bucket int, asker int, tags binary, counts binary"
_RESPONSE_SCHEMA = "bucket int, asker int, steps binary"


def order_shingles_by_frequency(
    docs: DataFrame, words: int, threshold: Fraction, lane_bytes: int
) -> DataFrame:
    """Return each row's ``key``, shingle set ``fingerprint`` and ``size``, and ``tokens``.

    ``tokens`` lists the shingles that may also occur in another row, in ascending order. Each has
    the quantized frequency in its top byte and a hash in the rest. ``tokens`` is null if there are
    too few to reach ``threshold`` with any other row, which is the case for most rows.

    Exact duplicate rows hash to the same lane. If one row's duplicates would overflow a lane, only
    two copies per key are processed, which is enough to mark their shingles as shared, and the
    result is joined back to all copies.
    """
    rows = docs.select(row_key(docs), text_or_empty().alias("text"))
    total_bytes, max_duplicate_bytes = _measure_row_bytes(rows)
    lanes = total_bytes // lane_bytes + 1
    if max_duplicate_bytes <= lane_bytes:
        return _ordered_in_lanes(rows, lanes, lane_bytes, words, threshold)
    capped_df = top_n_per_group(rows, ["key"], ["key"], 2).drop("place")
    ordered_df = _ordered_in_lanes(capped_df, lanes, lane_bytes, words, threshold)
    return lookup(rows.select("key"), ordered_df.dropDuplicates(["key"]), ["key"])


def _measure_row_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the maximum bytes added by any one row's duplicates."""
    size = F.octet_length("text").cast("long") + _ROW_BYTES
    per_key = rows.groupBy("key").agg(
        F.sum(size).alias("together"), F.max(size).alias("alone")
    )
    aggregates = F.sum("together"), F.max(F.col("together") - F.col("alone"))
    return tuple(per_key.agg(*map(F.zeroifnull, aggregates)).first())


def _ordered_in_lanes(
    rows: DataFrame, lanes: int, lane_bytes: int, words: int, threshold: Fraction
) -> DataFrame:
    ship_library(rows.sparkSession)
    # Both consumers of by_lane reuse the same shuffle.
    lane_id = F.pmod(F.xxhash64("key"), F.lit(lanes)).cast("int")
    by_lane = _group_round_robin(rows.withColumn("lane", lane_id), "lane")
    use_relays = lanes * _QUESTION_BYTES > lane_bytes
    num_regions, tag_dtype = (isqrt(lanes), "<u8") if use_relays else (lanes, "<u4")

    def build_requests(lane):
        return _ask(
            *_count_distinct_shingles(_sets(lane, words)),
            lane["lane"][0],
            num_regions,
            tag_dtype,
        )

    def order_shingles(lane, responses):
        return _order_partition_shingles(lane, responses, words, threshold)

    requests = by_lane.applyInArrow(build_requests, _REQUEST_SCHEMA)
    responses = (
        _relay_requests(requests, num_regions, lanes)
        if use_relays
        else _answered(requests)
    )
    shingle_schema = StructType.fromDDL(
        "fingerprint binary, size long, tokens array<long>"
    )
    schema = StructType([rows.schema["key"], *shingle_schema])
    return by_lane.cogroup(_group_round_robin(responses, "asker")).applyInArrow(
        order_shingles, schema
    )


def _group_round_robin(rows: DataFrame, id_col: str) -> GroupedData:
    """Group by ``id_col`` and partition round-robin. Hashing would double some tasks' load."""
    return rows.repartitionById(get_shuffle_partitions(rows), id_col).groupBy(id_col)


def _answered(questions: DataFrame) -> DataFrame:
    return _group_round_robin(questions, "bucket").applyInArrow(
        _answer_frequency_requests, _RESPONSE_SCHEMA
    )


def _relay_requests(questions: DataFrame, num_regions: int, buckets: int) -> DataFrame:
    """Resolve requests through relays. Their ``bucket`` is a region and ``tags`` are full hashes."""
    relay_id = F.expr(f"int(asker div {num_regions} * {num_regions} + bucket)")
    by_relay = _group_round_robin(questions.withColumn("relay", relay_id), "relay")

    def merge_requests(asked):
        shingles, inverse = np.unique(_unpack_hashes(asked).values, return_inverse=True)
        counts = np.bincount(
            inverse, RaggedArray.of_bytes(asked["counts"], "<u4").values
        )
        return _ask(shingles, counts, asked["relay"][0], buckets, "<u4")

    responses = _answered(by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA))
    return by_relay.cogroup(_group_round_robin(responses, "asker")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _unpack_hashes(asked: pa.Table) -> RaggedArray:
    return RaggedArray.of_bytes(asked["tags"], "<u8")


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    hashes = _unpack_hashes(asked)
    _, inverse = np.unique(hashes.values, return_inverse=True)
    steps = hashes.with_values(_steps(answers)[inverse])
    return asked.select(["bucket", "asker"]).append_column("steps", steps.as_binary())


def _steps(answers: pa.Table) -> np.ndarray:
    """Return the quantized frequencies of one requester's shingles, in hash order."""
    return RaggedArray.of_bytes(answers.sort_by("bucket")["steps"]).values


def _sets(lane: pa.Table, words: int) -> RaggedArray:
    return build_shingle_sets(split_words(pc.ascii_lower(lane["text"])).hashes(), words)


def _count_distinct_shingles(
    shingle_sets: RaggedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lane's distinct shingles in request order, with their local document frequencies."""
    return np.unique(shingle_sets.values, return_counts=True)


def _ask(
    shingles: np.ndarray,
    counts: np.ndarray,
    asker: pa.Scalar,
    buckets: int,
    tag_dtype: str,
) -> pa.Table:
    """Build frequency requests, bucketing by each hash's high 32 bits and tagging by its low bytes.

    Shingles that collide on both bucket and tag are counted together. This only moves them later
    in the sort order, consistently across all documents.
    """
    bucket_ids, starts = np.unique(
        ((shingles >> 32) * buckets) >> 32, return_index=True
    )
    per_bucket = partial(RaggedArray, offsets=np.append(starts, len(shingles)))
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "asker": pa.repeat(asker, len(bucket_ids)),
            "tags": per_bucket(shingles.astype(tag_dtype)).as_binary(),
            "counts": per_bucket(counts.astype("<u4")).as_binary(),
        }
    )


def _answer_frequency_requests(questions: pa.Table) -> pa.Table:
    tags, counts = (
        RaggedArray.of_bytes(questions[name], "<u4") for name in ("tags", "counts")
    )
    codes, _ = pd.factorize(tags.values)
    steps = np.ceil(_STEPS_PER_DOUBLING * np.log2(np.bincount(codes, counts.values)))
    responses = tags.with_values(np.minimum(steps, 127).astype(np.uint8)[codes])
    return questions.select(["bucket", "asker"]).append_column(
        "steps", responses.as_binary()
    )


def _order_partition_shingles(
    lane: pa.Table, answers: pa.Table, words: int, threshold: Fraction
) -> pa.Table:
    shingle_sets = _sets(lane, words)
    steps = _steps(answers)
    shared = _count_distinct_shingles(shingle_sets)[0][steps > 0]
    steps = steps[steps > 0].astype(np.uint64)
    indices = pd.Index(shared).get_indexer(shingle_sets.values)
    shared_sets = shingle_sets.with_values(indices).where(indices >= 0)

    is_candidate = (
        shared_sets.lengths * threshold.denominator
        >= shingle_sets.lengths * threshold.numerator
    )
    is_candidate &= shingle_sets.lengths > 0
    shared_sets = shared_sets.where(is_candidate[shared_sets.owners])
    tokens = shared_sets.with_values(
        (steps << 56 | shared >> 8).astype(np.int64)[shared_sets.values]
    ).sorted()
    return pa.table(
        {
            "key": lane["key"],
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary()
            ),
            "size": shingle_sets.lengths,
            "tokens": pc.if_else(is_candidate, tokens.as_lists(), None),
        }
    )
