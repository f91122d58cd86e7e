"""Skew-tolerant joins and per-key rankings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal

# A key with more than this fraction of the rows is hot, regardless of the task count.
_HOT_KEY_SHARE = 1 / 20

# Slices are hash-partitioned, so each task needs several for the load to be balanced.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if the join does not share its shuffle. An aggregation on
    the same keys before or after the join would reuse that shuffle and prevent the split.
    Wrapping the keys in a no-op expression hides their partitioning, so the split stays possible.
    """
    opaque_keys = {key: F.expr(f"greatest(`{key}`, `{key}`)") for key in keys}
    return df.join(lookup_df.withColumns(opaque_keys), list(keys), how).withColumns(
        opaque_keys
    )


def with_membership(
    df: DataFrame, column: str, members_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag whether ``column`` is in ``members_df``, which must be one column of distinct values."""
    flagged_df = members_df.toDF(column).withColumn(flag_col, F.lit(True))
    return lookup(df, flagged_df, [column], "left").fillna({flag_col: False})


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_fn: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Return the rows ranked at most ``n`` within their group, with the rank in ``place``.

    For small ``n``, Spark applies a per-task group limit before the shuffle, so a skewed group
    never ends up entirely in one task. For larger ``n``, a salted first pass has the same effect.
    """

    def filter_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = rank_fn().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).where(F.col("place") <= n)

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(df))
        )
    return filter_top_n(df, *keys)


def get_skew_threshold(df: DataFrame, num_tasks: int = 0) -> float:
    """Return the fraction of all rows above which a key is considered hot."""
    return min(_HOT_KEY_SHARE, 1 / max(num_tasks, get_shuffle_partitions(df)))


def find_hot_keys(
    counts_df: DataFrame, key: str, count_col: str, total_rows: int, num_tasks: int = 0
) -> dict:
    """Map each value of ``key`` that exceeds the skew threshold to its row count.

    The threshold is relative, so detection is independent of data volume. The number of hot keys
    is less than the largest of ``num_tasks``, the shuffle partition count and 20.
    """
    threshold = total_rows * get_skew_threshold(counts_df, num_tasks)
    return dict(
        counts_df.where(F.col(count_col) > threshold).select(key, count_col).collect()
    )


def even_cuts(
    df: DataFrame, value: Column, row_count: int, num_tasks: int = 0
) -> list[int]:
    """Return ascending boundaries that split ``df`` into roughly equal slices, several per task.

    As in range partitioning, the boundaries only affect row placement, so they are estimated from
    a fixed number of samples per slice. A quantile sketch of all rows would be too large to merge.
    """
    num_slices = max(num_tasks, get_shuffle_partitions(df)) * _SLICES_PER_TASK
    quantiles = array_literal([i / num_slices for i in range(1, num_slices)], "double")
    sample_df = df.sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0)
    boundaries = sample_df.agg(
        F.percentile_approx(value, quantiles, 10 * num_slices)
    ).first()[0]
    return sorted(set(boundaries or ()))


def with_bucket_index(
    df: DataFrame, column: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add the number of ascending ``boundaries`` at or below ``column``, using binary search."""
    boundary_array = array_literal(boundaries, "bigint")
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        next_index = index + 2**bit
        can_advance = F.try_element_at(boundary_array, next_index) <= F.col(column)
        df = df.withColumn(output_col, F.when(can_advance, next_index).otherwise(index))
    return df
