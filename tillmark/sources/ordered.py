"""Tables whose rows are globally sorted when their files are read in file name order.

Spark range-partitions the rows and writes one numbered file per range, avoiding a single-task sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ordering import with_row_number


class SortOrderError(RuntimeError):
    """Raised when a table's rows are not stored in the expected sort order."""


def read_in_order(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``row_no`` to a scan of one Parquet directory, by file name and row index.

    Raises ``SortOrderError`` if the stored order does not match ``order_by``.
    """
    file_position = F.struct("_metadata.file_name", "_metadata.row_index").alias(
        "_place"
    )
    numbered_df = with_row_number(
        df.select("*", file_position), ["_place"], "row_no"
    ).drop("_place")
    mismatch_count = (
        with_row_number(numbered_df, [*order_by, "row_no"], "_due")
        .where("_due != row_no")
        .count()
    )
    if mismatch_count:
        raise SortOrderError(f"{mismatch_count} rows are out of order")
    return numbered_df
