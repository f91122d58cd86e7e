"""Partitioned Parquet tables and their write operations: replace, rewrite, append and upsert.

Each write creates one new partition, ``_batch=<id>``. Tables that are looked up or updated by key
are subpartitioned by ``_bucket=<hash of the key>``. An upsert rewrites only the affected buckets,
using an anti-join and a union. A lookup reads only the relevant buckets, using dynamic partition
pruning. A full table read is a plain scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.files import Folder
from tillmark.operators.sieve import split_by_key_filter
from tillmark.operators.sizing import estimate_task_count
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import STORED_TABLES, TableSchema
from tillmark.scratch import CODEC, materialize_with_metric
from tillmark.sources.clustered import read_bucketed, write_bucketed

# Session config key for the number of buckets in a newly written table.
BUCKETS_CONFIG_KEY = "spark.tillmark.buckets"
_MIN_BUCKETS = 16
# Each file holds several tasks' worth of input, so upserts do not shuffle it as a small file.
_SHARES_PER_FILE = 4

BATCH, _BUCKET = "_batch", "_bucket"

# Maps each batch directory to its active bucket IDs, or to None if the whole batch is active.
Folders = dict[str, list[int] | None]


@dataclass(frozen=True)
class Change:
    """A write of ``rows`` to a table. A table written from scratch is bucketed by ``key``.

    ``follows`` lists the upstream tables that have now been fully processed, including their
    changes in the same commit. ``note`` is a small metadata value stored with the table.
    ``in_place`` means each task's rows span few buckets, so a full write can skip the shuffle.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    _: KW_ONLY
    follows: Sequence[str] = ()
    note: Any = None
    in_place: bool = False


class Replace(Change):
    """Overwrite the table with the given rows."""


class Rewrite(Replace):
    """Compact the table's existing rows into a single batch."""


class Append(Change):
    """Append rows without modifying existing files."""


@dataclass(frozen=True)
class Upsert(Change):
    """Insert rows, replacing existing rows that match on ``key`` using null-safe equality.

    Existing rows whose key appears in ``removed`` are also deleted. ``bucket_by``, if given,
    overrides the bucketing columns and must be functionally dependent on the key.
    """

    removed: DataFrame | None = None
    bucket_by: Sequence[str] = ()


def get_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or one per core with a minimum of ``_MIN_BUCKETS``."""
    configured_count = spark.conf.get(BUCKETS_CONFIG_KEY, None)
    return int(
        configured_count or max(spark.sparkContext.defaultParallelism, _MIN_BUCKETS)
    )


def repartition_by_bucket(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key_cols`` so each partition maps to one bucket of a new table."""
    num_buckets = get_bucket_count(df.sparkSession)
    num_files = estimate_task_count(df) // _SHARES_PER_FILE
    return df.repartition(num_buckets * (num_files // num_buckets + 1), *key_cols)


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of a table.

    ``edition`` changes whenever existing rows are rewritten, but not on appends.
    ``follows`` maps each upstream table to its last processed offset: edition and batch count.
    """

    name: str
    types: dict[str, str]
    folders: Folders = field(default_factory=dict)
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0
    edition: str | None = None
    follows: dict[str, list] = field(default_factory=dict)
    note: Any = None

    @classmethod
    def declared(cls, name: str, path: str | None = None) -> Table:
        types = {
            column: field_type.sql_type
            for column, field_type in STORED_TABLES[name].fields.items()
        }
        return cls(name, types, {path: None} if path else {}, edition=path)

    @property
    def layout(self) -> TableSchema:
        return STORED_TABLES.get(self.name) or TableSchema(self.name, {}, delimiter="")

    def _bucket(self) -> Column:
        key_cols = (F.col(name).cast(self.types[name]) for name in self.bucket_by)
        return F.pmod(F.hash(*key_cols), F.lit(self.buckets))

    def visible(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.types))

    def scan(self, spark: SparkSession, file_filter: str = "true") -> DataFrame:
        """Read the files matching ``file_filter``, including the partition columns."""
        ddl = ", ".join(f"`{name}` {sql_type}" for name, sql_type in self.types.items())
        ddl += f", {BATCH} string, {_BUCKET} int"
        subdirs_by_root = defaultdict(list)
        for batch_path, bucket_ids in self.folders.items():
            root, _, name = batch_path.rpartition("/")
            subdirs_by_root[root] += (
                [f"{name}/{_BUCKET}={bucket}" for bucket in bucket_ids]
                if bucket_ids
                else [name]
            )

        def read_partitions(root: str, subdirs: Sequence[str]) -> DataFrame:
            if self.buckets and self.layout.clustered:
                return read_bucketed(
                    spark, root, subdirs, ddl, self.bucket_by, self.buckets
                )
            options = {"basePath": root} if subdirs[0].startswith(BATCH) else {}
            return spark.read.load(
                [f"{root}/{subdir}" for subdir in subdirs], "parquet", ddl, **options
            )

        if not subdirs_by_root:
            # The false filter marks the relation as empty, so the optimizer can eliminate joins.
            return spark.read.schema(ddl).parquet().where(F.lit(False))
        return union_by_name(
            read_partitions(*item).where(file_filter)
            for item in subdirs_by_root.items()
        )

    def near(self, scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune ``scan_df`` to the buckets of ``keys_df``, if those can be determined."""
        if self.buckets and set(self.bucket_by) <= set(keys_df.columns):
            # Dynamic partition pruning requires the other side to be broadcast and have a filter.
            buckets_df = (
                keys_df.select(self._bucket().alias(_BUCKET))
                .where(f"{_BUCKET} >= 0")
                .distinct()
            )
            scan_df = scan_df.join(F.broadcast(buckets_df), _BUCKET, "left_semi")
        return self.visible(scan_df)

    def rows_in(
        self, spark: SparkSession, folders: Folders, file_filter: str = "true"
    ) -> DataFrame:
        return self.visible(replace(self, folders=folders).scan(spark, file_filter))

    def after(self, change: Change, batch_path: str) -> Table:
        """Write ``change`` to the new directory ``batch_path`` and return the updated snapshot."""
        if isinstance(change, Upsert):
            return self._upserted(change, batch_path)
        if isinstance(change, Append) and self.folders:
            return replace(
                self, folders=self.folders | self._store(change.rows, batch_path)
            )
        edition = self.edition if isinstance(change, Append) else batch_path
        return self._made_of(
            change.rows, change.key, batch_path, edition, change.in_place
        )

    def _made_of(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        batch_path: str,
        edition: str | None,
        skip_shuffle=False,
    ) -> Table:
        types = {column.name: column.dataType.simpleString() for column in df.schema}
        bucket_by = list(key_cols or self.layout.bucket_by)
        num_buckets = get_bucket_count(df.sparkSession) if bucket_by else 0
        table = replace(
            self, types=types, bucket_by=bucket_by, buckets=num_buckets, edition=edition
        )
        if skip_shuffle and num_buckets:
            return replace(table, folders=table._store(df.limit(0), batch_path, df))
        return replace(table, folders=table._store(df, batch_path))

    def _store(
        self, df: DataFrame, batch_path: str, *prepartitioned_dfs: DataFrame
    ) -> dict[str, None]:
        """Write one batch, rebalancing so small partitions get one file and skewed ones are split.

        ``prepartitioned_dfs``, such as rows from large bucket files, are written without a shuffle.
        """
        df, partition_col = self.visible(df), self.layout.partitioned_by
        if not self.buckets:
            output_df = df.hint("rebalance", partition_col) if partition_col else df
            output_df.write.parquet(
                batch_path, partitionBy=partition_col, compression=CODEC
            )
            return {batch_path: None}
        shuffle_df, *no_shuffle_dfs = (
            part.withColumn(_BUCKET, self._bucket())
            for part in (df, *prepartitioned_dfs)
        )
        output_df = union_by_name(
            [shuffle_df.hint("rebalance", _BUCKET), *no_shuffle_dfs]
        )
        if self.layout.clustered:
            write_bucketed(output_df, batch_path, _BUCKET, self.bucket_by, self.buckets)
        else:
            sorted_df = output_df.sortWithinPartitions(_BUCKET, *self.bucket_by)
            sorted_df.write.parquet(batch_path, partitionBy=_BUCKET, compression=CODEC)
        has_data = any(Folder(df.sparkSession, batch_path).partition_values(_BUCKET))
        return {batch_path: None} if has_data else {}

    def _split(
        self, spark: SparkSession, affected_ids: set[int]
    ) -> tuple[Folders, Folders]:
        """Split the table's directories into affected and unaffected buckets."""
        affected, unaffected = {}, {}
        for batch_path, listed_ids in self.folders.items():
            active_ids = set(
                listed_ids
                or map(int, Folder(spark, batch_path).partition_values(_BUCKET))
            )
            for folders, bucket_ids in (
                (affected, active_ids & affected_ids),
                (unaffected, active_ids - affected_ids),
            ):
                if bucket_ids:
                    folders[batch_path] = (
                        listed_ids if bucket_ids == active_ids else sorted(bucket_ids)
                    )
        return affected, unaffected

    def _upserted(self, change: Upsert, batch_path: str) -> Table:
        spark = change.rows.sparkSession
        bucket_by = list(change.bucket_by or change.key)
        if not self.folders:
            return self._made_of(change.rows, bucket_by, batch_path, batch_path)
        change_dfs = [self.visible(change.rows)]
        if change.removed is not None:
            change_dfs.append(change.removed.select(*{*change.key, *bucket_by}))
        if bucket_by != self.bucket_by:
            unchanged_df = _exclude_keys(
                self.rows_in(spark, self.folders), change.key, change_dfs
            )
            return self._made_of(
                unchanged_df.unionByName(change_dfs[0]),
                bucket_by,
                batch_path,
                batch_path,
            )

        materialized = (
            materialize_with_metric(df, F.collect_set(self._bucket()))
            for df in change_dfs
        )
        change_dfs, affected_ids = zip(*materialized, strict=True)
        if not any(affected_ids):
            return self
        affected, unaffected = self._split(spark, set().union(*affected_ids))
        # Compact files below Spark's open cost with the new rows to keep the file count low.
        is_small_file = f"_metadata.file_size < {spark._jconf.filesOpenCostInBytes()}"
        small_files_df, large_files_df = (
            _exclude_keys(
                self.rows_in(spark, affected, file_filter), change.key, change_dfs
            )
            for file_filter in (is_small_file, f"NOT {is_small_file}")
        )
        new_folders = self._store(
            small_files_df.unionByName(change_dfs[0]), batch_path, large_files_df
        )
        return replace(self, folders=unaffected | new_folders, edition=batch_path)


def _exclude_keys(
    existing_df: DataFrame, key_cols: Sequence[str], change_dfs: Sequence[DataFrame]
) -> DataFrame:
    keys_df = union_by_name(df.select(*key_cols) for df in change_dfs)
    join_condition = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"named.{name}")) for name in key_cols
    ]
    candidates_df, unmatched_df = split_by_key_filter(existing_df, keys_df, key_cols)
    retained_df = candidates_df.alias("stored").join(
        keys_df.alias("named"), join_condition, "left_anti"
    )
    return retained_df.unionByName(unmatched_df) if unmatched_df else retained_df
