"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

The index is a Parquet table, bucketed and sorted by digest. Each batch of documents is reduced to
one row per digest, and new digests are found with a sort-merge anti-join and appended. Only the
batch's digests are shuffled, never the index, and duplicates are combined map-side first.
"""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.files import Folder
from tillmark.llm.documents import row_key, filter_by_keys, text_or_empty
from tillmark.operators.skew import lookup
from tillmark.scratch import materialize

_DIGEST_COLUMN = "text_sha256"
_BUCKET_COUNT_FILE = "buckets.txt"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text with ASCII whitespace removed."""
    return F.sha2(
        reduce(lambda acc, char: F.replace(acc, F.lit(char)), string.whitespace, text),
        256,
    )


class DigestIndex:
    """Persistent index mapping each ingested text's digest to the key of its canonical row.

    The index is stored under ``path`` and does not need a persistent catalog. ``buckets`` applies
    only when the index is created, and defaults to the number of shuffle partitions. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, str(path))
        if not self._folder.holds(_BUCKET_COUNT_FILE):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            self._folder.create_text(_BUCKET_COUNT_FILE, str(num_buckets))
        self.buckets = int(self._folder.read_text(_BUCKET_COUNT_FILE))

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Register the index as a table so Spark can use its bucketing, and yield the table name.

        The table is external, so dropping it on exit does not delete its files.
        """
        table_name = f"digest_index_{uuid4().hex}"
        location = f"{self._folder.path}/digests".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(f"""CREATE TABLE {table_name}
            ({_DIGEST_COLUMN} string, keeper struct<unnamed: boolean, doc_id: long, checksum: long>)
            USING parquet CLUSTERED BY ({_DIGEST_COLUMN}) SORTED BY ({_DIGEST_COLUMN}) INTO {self.buckets} BUCKETS
            LOCATION '{location}'""")
        try:
            if not self._folder.holds("digests"):
                self._spark.table(table_name).limit(0).write.insertInto(table_name)
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Add new digests from ``docs`` to the index and map every row to its canonical row.

        Texts are compared with whitespace removed, and null is treated as empty. A text indexed by
        an earlier batch keeps its canonical row. Otherwise the longest original text is kept, with
        ties broken by smallest id, nulls last. This is idempotent: rerunning a batch, even after a
        partial failure, produces the same index and result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same digest),
        ``kept``, ``text_sha256`` and the row's ``key``. Identical rows get identical results.
        """
        text = text_or_empty()
        doc_digests = materialize(
            docs.select(
                row_key(docs),
                text_digest(text).alias(_DIGEST_COLUMN),
                F.length(text).alias("n"),
            )
        )
        # Materialize, or Spark would join before aggregating and send all duplicates to one task.
        digest_groups = materialize(
            doc_digests.groupBy(_DIGEST_COLUMN).agg(
                F.min(F.struct(-F.col("n"), "key"))["key"].alias("keeper"),
                F.count("*").alias("group_size"),
            )
        )
        with self.as_table() as table_name:
            new_digests = self.unseen(digest_groups.drop("group_size"), table_name)
            new_digests.repartition(self.buckets, _DIGEST_COLUMN).write.insertInto(
                table_name
            )
            index_df = self._spark.table(table_name).hint("merge")
            canonical_keys = materialize(
                digest_groups.drop("keeper").join(index_df, _DIGEST_COLUMN)
            )
        return lookup(doc_digests, canonical_keys, [_DIGEST_COLUMN]).select(
            "key.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("key") == F.col("keeper")).alias("kept"),
            _DIGEST_COLUMN,
            "key",
        )

    def unseen(self, digests: DataFrame, table_name: str) -> DataFrame:
        """Return rows whose ``text_sha256`` is not in the index table from ``as_table``."""
        return digests.join(
            self._spark.table(table_name).hint("merge"), _DIGEST_COLUMN, "left_anti"
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Admit ``docs`` to the index and return the rows that stay; a repeated row stays once."""
    return filter_by_keys(docs, index.admit(docs).where("kept"))
