"""Checksums for comparing two DataFrames without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum over all rows, including duplicates."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(20,0)")))
