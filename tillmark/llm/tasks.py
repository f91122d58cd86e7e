"""Helpers for vectorized text processing in Spark tasks and collecting bounded-size aggregates."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.llm.documents import column, text_or_empty
from tillmark.llm.ragged import RaggedArray, split_row_ranges, lengths_to_offsets
from tillmark.operators.skew import get_shuffle_partitions
from tillmark.scratch import create_process_scoped_file

# Approximate bytes of text a task processes in memory at once. A longer text is never split.
CHUNK_BYTES = 1 << 21
_VECTOR_SLICE_SIZE = 1 << 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        create_process_scoped_file(spark, ".zip", zip_buffer.getvalue())
    )
    _contexts_with_library.add(spark.sparkContext)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of text. The text column must be last."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy()
        for start, stop in split_row_ranges(lengths_to_offsets(sizes), chunk_bytes):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a ``func`` that yields sequences of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), arrow_schema)

    # mapInArrow resolves input columns by name, which fails for names that need quoting.
    safe_names = (
        name if name.isidentifier() else f"_{i}" for i, name in enumerate(df.columns)
    )
    return df.toDF(*safe_names).mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Derive columns from each row's text with ``func``, passing through the ``carry`` columns.

    A derived column replaces a passthrough column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        column(name) for name in carry if name.lower() not in derived_schema.names
    ]
    df = docs.select(*passthrough_cols, sanitized_text())

    def process_partition(batches):
        for chunk in chunk_batches(batches, chunk_bytes):
            *passthrough_arrays, texts = chunk.columns
            yield *passthrough_arrays, *func(texts)

    return map_batches(
        df,
        process_partition,
        StructType([*df.schema.fields[:-1], *derived_schema.fields]),
    )


def sum_vectors(
    docs: DataFrame, aggregate: Callable[[Iterator[pa.Array]], np.ndarray], size: int
) -> np.ndarray:
    """Aggregate each partition's texts into a vector of ``size`` integers and sum the vectors.

    The vectors are summed slice by slice on the executors, and only the total is collected. Integer
    addition is order-independent, so the sum is deterministic across reruns.
    """

    def aggregate_partition(batches):
        return aggregate(
            chunk.columns[-1] for chunk in chunk_batches(batches, CHUNK_BYTES)
        )

    return _sum_task_vectors(docs.select(sanitized_text()), aggregate_partition, size)


def sum_vectors_by_shard(
    docs: DataFrame, aggregate: Callable[[Iterator[pa.Array]], np.ndarray], size: int
) -> np.ndarray:
    """Like ``sum_vectors``, but compute one vector per ``shard``, with texts ordered by ``turn``.

    A shard's chunk boundaries do not depend on its partition or on other shards in that partition.
    """

    def aggregate_partition(batches):
        chunks = chunk_batches(batches, CHUNK_BYTES)
        rows = (
            row
            for chunk in chunks
            for row in zip(*chunk.to_pydict().values(), strict=True)
        )
        shards = (
            _chunk_texts(map(itemgetter(1), group))
            for _, group in groupby(rows, itemgetter(0))
        )
        return sum(map(aggregate, shards), np.zeros(size, np.int64))

    # Fix the partition count: AQE would coalesce by byte size, which understates the compute cost.
    partitioned_df = docs.repartition(get_shuffle_partitions(docs), "shard")
    sorted_df = partitioned_df.sortWithinPartitions("shard", "turn")
    return _sum_task_vectors(
        sorted_df.select("shard", sanitized_text()), aggregate_partition, size
    )


def _chunk_texts(texts: Iterable[str]) -> Iterator[pa.Array]:
    chunk, size = [], 0
    for text in texts:
        if size >= CHUNK_BYTES:
            yield pa.array(chunk)
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    yield pa.array(chunk)


def _sum_task_vectors(
    df: DataFrame, aggregate_partition: Callable[[Iterator], np.ndarray], size: int
) -> np.ndarray:
    def emit_slices(batches):
        vector = aggregate_partition(batches)
        if vector.any():
            starts = np.arange(0, size, _VECTOR_SLICE_SIZE)
            yield starts, RaggedArray(vector, np.append(starts, size)).as_lists()

    sums = (
        map_batches(df, emit_slices, "first long, slice array<long>")
        .repartition("first")
        .select("first", F.posexplode("slice"))
        .groupBy("first", "pos")
        .agg(F.sum("col").alias("total"))
        .select((F.col("first") + F.col("pos")).alias("index"), "total")
        .toArrow()
    )
    vector = np.zeros(size, np.int64)
    vector[sums["index"].to_numpy()] = sums["total"].to_numpy()
    return vector


def count_terms(
    docs: DataFrame, extract_terms: Callable[[pa.Array], pa.Array], term_type: str
) -> DataFrame:
    """Return each extracted ``term``, of SQL type ``term_type``, with its corpus-wide ``count``."""

    def count_partition(batches):
        for chunk in chunk_batches(batches, 2 * CHUNK_BYTES):
            yield pc.value_counts(extract_terms(chunk.columns[-1])).flatten()

    partial_counts = map_batches(
        docs.select(sanitized_text()), count_partition, f"term {term_type}, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def get_top_terms(counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent terms from materialized ``count_terms`` output.

    Ties are broken by ascending term. The minimum qualifying count is computed first, so tasks only
    send terms that reach it. A corpus of n terms has fewer than sqrt(2n) distinct counts.
    """
    min_count, total_terms = 0, 0
    for min_count, num_terms in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_terms += num_terms
        if total_terms >= limit:
            break
    candidates_df = counts.where(F.col("count") >= min_count)
    return candidates_df.orderBy(F.desc("count"), "term").limit(limit).toArrow()
