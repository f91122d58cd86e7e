"""Read, key, deduplicate and sample document rows, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.skew import top_n_per_group
from tillmark.scratch import materialize_with_metric

FLAT_KEY_COLUMNS = ["key_unnamed", "key_id", "key_checksum"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null ``key`` struct that only duplicate rows share. Sorts by id, nulls last."""
    columns = [column(name) for name in docs.columns]
    checksum = F.xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        checksum.alias("checksum"),
    ).alias("key")


def flatten_key(df: DataFrame) -> DataFrame:
    """Replace the ``key`` struct with ``FLAT_KEY_COLUMNS`` for use as join keys.

    Materializing a struct changes its type, and the resulting cast would add a shuffle to a join.
    """
    fields = F.col("key.unnamed"), F.zeroifnull("key.doc_id"), F.col("key.checksum")
    return df.withColumns(dict(zip(FLAT_KEY_COLUMNS, fields, strict=True))).drop("key")


def _pack_rows(docs: DataFrame) -> DataFrame:
    return flatten_key(docs.select(row_key(docs), F.struct("*").alias("row")))


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``FLAT_KEY_COLUMNS``, packing all input columns into the ``row`` struct."""
    return top_n_per_group(
        _pack_rows(docs), FLAT_KEY_COLUMNS, FLAT_KEY_COLUMNS, 1
    ).drop("place")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``keys`` names, with all their columns; a repeated row once.

    ``keys`` lists a row as often as ``docs`` has it, so it shows whether any is repeated. The texts
    are shuffled once at most, and not at all if the keys are few enough to be broadcast.
    """
    key_counts = flatten_key(keys.select("key")).groupBy(*FLAT_KEY_COLUMNS).count()
    distinct_keys, duplicate_key_count = materialize_with_metric(
        key_counts, F.count_if(F.col("count") > 1)
    )
    packed_rows = deduplicate_rows(docs) if duplicate_key_count else _pack_rows(docs)
    return packed_rows.join(distinct_keys, FLAT_KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their ``text`` and 0/1 ``label``.

    The limit allows the ids to be broadcast, which avoids shuffling the text. Null labels are
    dropped, and an id with multiple labels gets the maximum.
    """
    valid_labels = labels.dropna(subset=["doc_id", label_col])
    # Downsample the ids first so that the input to the final sort stays close to the limit.
    downsample_factor = max(valid_labels.count() // (2 * max_rows), 1)
    sampled_labels = (
        valid_labels.where(
            F.xxhash64("doc_id") <= 2**64 // downsample_factor - 2**63 - 1
        )
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id")
