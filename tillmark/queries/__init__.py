"""Predefined queries: functions of ``(spark, data_dir)`` that run a job with standard parameters.

``data_dir`` is treated as read-only. Jobs that write tables run in a new warehouse in the
checkpoint directory, overlaid on ``data_dir``. Most queries have an accompanying ``.sql`` file with
an equivalent DuckDB query, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillmark.queries import calling, loading, quality, retail, school, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (retail, school, loading, quality, streams, calling)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
