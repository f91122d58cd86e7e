"""Shuffle helpers that scale the task count with the input size to keep per-task data bounded.

Adaptive query execution (AQE) coalesces partitions by compressed size and never exceeds the
configured count. A task that repeatedly sorts and aggregates needs many times that size in memory.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.skew import lookup, get_shuffle_partitions

# Session config key for the target number of input file bytes per task.
TASK_BYTES_SETTING = "spark.tillmark.taskBytes"
_DEFAULT_TASK_BYTES = 4 * 2**20
# Size multiplier for input that is sorted only once, as in a join or ranking.
SINGLE_SORT_WEIGHT = 1 / 4

# Salt counts only affect partitioning, so they are estimated from a 1-in-N sample.
_ROWS_PER_SAMPLE = 100
# Salts are hash-partitioned, so each task needs several for the load to be balanced.
_SALTS_PER_TASK = 4


def estimate_task_count(df: DataFrame, weight: float = 1) -> int:
    """Estimate the task count from the input file size times ``weight``, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    size = sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
    is_size_known = size < df.sparkSession._jconf.defaultSizeInBytes()
    task_bytes = int(
        df.sparkSession.conf.get(TASK_BYTES_SETTING, None) or _DEFAULT_TASK_BYTES
    )
    return (
        ceil(size * weight / task_bytes)
        if is_size_known
        else get_shuffle_partitions(df)
    )


def get_min_task_count(df: DataFrame) -> int:
    """Return the default parallelism, capped at the configured number of shuffle partitions."""
    return min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions; let Spark choose if that is small."""
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > get_min_task_count(df)
        else df.repartition(*keys)
    )


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition only if ``num_tasks`` is large, so small inputs are reduced before shuffling."""
    return (
        repartition_by_keys(df, keys, num_tasks)
        if num_tasks > get_min_task_count(df)
        else df
    )


def partitioned_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    how: str = "inner",
    salt_spec: tuple[DataFrame, str] | None = None,
) -> DataFrame:
    """Join in at least ``num_tasks`` tasks; use ``lookup`` if that count or ``lookup_df`` is small.

    AQE does not split skewed partitions of an explicitly partitioned join. If the first key may be
    skewed, pass ``salt_spec``: a DataFrame used to count key frequencies eagerly, and an id column
    it shares with ``df``. Rows with a hot key are salted by that id, and the matching rows of
    ``lookup_df`` are replicated for each salt.
    """
    if num_tasks <= get_min_task_count(df) or _is_broadcastable(lookup_df):
        return lookup(df, lookup_df, keys, how)
    if salt_spec is None:
        return repartition_by_keys(df, keys, num_tasks).join(
            repartition_by_keys(lookup_df, keys, num_tasks), list(keys), how
        )
    salted_df, replicated_df = _salt_join_inputs(
        df, lookup_df, keys[0], num_tasks, salt_spec
    )
    return partitioned_lookup(
        salted_df, replicated_df, [*keys, "lane"], num_tasks, how
    ).drop("lane")


def aggregate_and_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[..., DataFrame],
    num_tasks: int,
    id_col: str,
) -> DataFrame:
    """Sum by ``keys`` using ``aggregate(df, *keys[1:])`` and join ``lookup_df`` on the first key.

    If ``num_tasks`` is large, both steps share one shuffle. Hot join keys are then salted by
    ``id_col``, as in ``partitioned_lookup``, and the caller must sum the per-salt partial totals.
    """
    if num_tasks <= get_min_task_count(df):
        return lookup(aggregate(df, *keys[1:]), lookup_df, keys[:1])
    salted_df, replicated_df = _salt_join_inputs(
        df, lookup_df, keys[0], num_tasks, (df, id_col)
    )
    join_keys = [keys[0], "lane"]
    totals_df = aggregate(
        repartition_by_keys(salted_df, join_keys, num_tasks), *keys[1:], "lane"
    )
    return totals_df.join(
        repartition_by_keys(replicated_df, join_keys, num_tasks), join_keys
    ).drop("lane")


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    num_tasks: int,
    salt_spec: tuple[DataFrame, str],
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``lane`` to ``df`` and replicate each lookup row per salt of its key."""
    key_source_df, id_col = salt_spec
    num_salts = _salt_count(key_source_df, key, id_col, num_tasks)
    # Null keys never match, so their rows can go to any partition.
    salt = F.pmod(
        F.xxhash64(id_col), F.when(F.isnull(key), num_tasks).otherwise(num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.withColumn("lane", salt.cast("int")), replicated_df


def _is_broadcastable(df: DataFrame) -> bool:
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _salt_count(df: DataFrame, key: str, id_col: str, num_tasks: int) -> Column:
    """Return each key's salt count: 1 except for hot keys, which number under ``num_tasks``."""
    sample_df = df.where(F.pmod(F.hash(id_col), _ROWS_PER_SAMPLE) == 0)
    task_load = F.col("count") * num_tasks / sample_df.agg(F.count("*")).scalar()
    hot_keys_df = sample_df.groupBy(key).count().where(task_load > 1).dropna()
    salt_groups = (
        hot_keys_df.groupBy(F.ceil(task_load * _SALTS_PER_TASK))
        .agg(F.collect_list(key))
        .collect()
    )
    cases = (
        F.when(F.col(key).isin(sorted(keys)), num_salts)
        for num_salts, keys in sorted(salt_groups)
    )
    return F.coalesce(*cases, F.lit(1))
