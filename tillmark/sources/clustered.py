"""Bucketed Parquet I/O. Tables with the same bucket key and count join without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is registered as a table just
long enough to write it or list its files. The table is external and needs no persistent catalog.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmark.scratch import CODEC, create_scratch_dir


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillmark_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    partition_by: str,
    bucket_by: Sequence[str],
    num_buckets: int,
) -> None:
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.write.partitionBy(partition_by)
            .bucketBy(num_buckets, *bucket_by)
            .sortBy(*bucket_by)
        )
        writer.saveAsTable(table_name, "parquet", path=path, compression=CODEC)


def materialize_bucketed(
    df: DataFrame, bucket_by: Sequence[str], num_buckets: int, sort_by: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` as a bucketed table, preserving its partitioning.

    Expects ``df`` to be partitioned by ``bucket_by`` into ``num_buckets`` partitions.
    """
    spark = df.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, *bucket_by).sortBy(*bucket_by, *sort_by)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=create_scratch_dir(spark, "step"),
            compression=CODEC,
        )
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Sequence[str],
    ddl: str,
    bucket_by: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read ``partition_dirs`` under ``base_path``. All must be written by ``write_bucketed``."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({ddl}) USING parquet OPTIONS (basePath = :root)
            CLUSTERED BY ({", ".join(bucket_by)}) INTO {num_buckets} BUCKETS LOCATION :folders""",
            {
                "root": base_path,
                "folders": f"{base_path}/{{{','.join(partition_dirs)}}}",
            },
        )
        return spark.table(table_name)
