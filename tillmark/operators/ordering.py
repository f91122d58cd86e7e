"""Row numbers, running totals and previous values over data too large to sort in one task.

Rows are range-partitioned into ranges of about equal size. Each range is processed by its own task,
and state from preceding ranges comes from a summary with one row per range.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.scratch import materialize

RANGE_COLUMN = "_range"
_ROW_COLUMN = "_row"

# monotonically_increasing_id stores the row index within the partition in its low 33 bits.
_ROW_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and tag each row with its range. Tied rows share a range.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                _ROW_COLUMN: row_index_in_partition(),
            }
        )
    )


def _compute_range_offsets(
    partitioned: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each value's sum over all ranges preceding the current row's range."""
    sums = [F.sum(value).alias(name) for name, value in values.items()]
    summary = {
        row[RANGE_COLUMN]: row
        for row in partitioned.groupBy(RANGE_COLUMN).agg(*sums).collect()
    }
    preceding_ranges = range(max(summary, default=0))

    def build_offset(name: str) -> Column:
        totals = (
            summary[index][name] if index in summary else 0
            for index in preceding_ranges
        )
        return F.get(
            array_literal(accumulate(totals, initial=0), "bigint"), RANGE_COLUMN
        )

    return {name: build_offset(name) for name in values}


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, after: Column | int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    partitioned = partition_by_range(df, order_by)
    offset = _compute_range_offsets(partitioned, {name: F.lit(1)})[name]
    return partitioned.withColumn(name, offset + F.col(_ROW_COLUMN) + 1 + after).drop(
        RANGE_COLUMN, _ROW_COLUMN
    )


def get_max_id(table: DataFrame, column: str) -> int:
    """Return the highest id in ``table``, or 0 if it is empty. New rows are numbered after it."""
    return table.agg(F.max(column)).first()[0] or 0


def with_running_totals(
    partitioned: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each non-null integer value, including the current row and its ties.

    ``partitioned`` must come from ``partition_by_range`` with the same ``order_by``.
    """
    offsets = _compute_range_offsets(partitioned, values)
    window = Window.partitionBy(RANGE_COLUMN).orderBy(*order_by)
    return partitioned.withColumns(
        {
            name: offsets[name] + F.sum(value).over(window)
            for name, value in values.items()
        }
    )


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], column: str, name: str
) -> DataFrame:
    """Add the sum of a non-null integer ``column`` over preceding rows. Ties break arbitrarily."""
    inclusive_totals = with_running_totals(
        partition_by_range(df, order_by), [_ROW_COLUMN], {name: F.col(column)}
    )
    return inclusive_totals.withColumn(name, F.col(name) - F.col(column)).drop(
        RANGE_COLUMN, _ROW_COLUMN
    )


def with_previous_value(
    partitioned: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the last non-null ``column`` value from preceding rows with the same non-null keys.

    ``partitioned`` must come from ``partition_by_range``, which determines the row order.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*keys).orderBy(RANGE_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(RANGE_COLUMN, *keys).orderBy(_ROW_COLUMN).rowsBetween(*frame)
    )
    last_value = F.last(column, ignorenulls=True)
    carry_forward = (
        partitioned.groupBy(RANGE_COLUMN, *keys)
        .agg(
            F.max_by(column, F.when(F.isnotnull(column), F.col(_ROW_COLUMN))).alias(
                column
            )
        )
        .select(
            RANGE_COLUMN, *keys, last_value.over(preceding_ranges).alias("_carried")
        )
        .dropna(subset="_carried")
    )
    return (
        partitioned.withColumn(name, last_value.over(preceding_rows))
        .join(carry_forward, [RANGE_COLUMN, *keys], "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried")
    )


def with_running_aggregate(
    partitioned: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    value: Column,
    name: str,
) -> DataFrame:
    """Add a running ``agg_func`` (sum, minimum or maximum) of ``value`` per key.

    ``partitioned`` must come from ``partition_by_range``. A key's aggregate over preceding ranges
    is prepended to each range as a seed row, so no task holds more of a key than one range does.
    """
    preceding_ranges = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    preceding_ranges = preceding_ranges.rowsBetween(Window.unboundedPreceding, -1)
    with_value = partitioned.withColumn(name, value)
    seed_rows = (
        with_value.groupBy(RANGE_COLUMN, *keys)
        .agg(agg_func(name).alias(name))
        .withColumns(
            {name: agg_func(name).over(preceding_ranges), _ROW_COLUMN: F.lit(-1)}
        )
    )
    return (
        with_value.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            name,
            agg_func(name).over(
                Window.partitionBy(RANGE_COLUMN, *keys).orderBy(_ROW_COLUMN)
            ),
        )
        .where(F.col(_ROW_COLUMN) >= 0)
    )
