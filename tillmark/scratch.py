"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillmark.files import Folder, temporary_folder

# Wide decimals are mostly padding, which zstd compresses far better than Spark's default codec.
CODEC = "zstd"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Outside a scratch scope, tables are written to a per-process directory that is deleted on exit.
_process_temp_dirs: dict[str, str] = {}
_process_lock = Lock()
_process_exit_stack = ExitStack()
atexit.register(_process_exit_stack.close)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or f"file://{tempfile.gettempdir()}"


def _get_process_temp_dir(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    with _process_lock:
        if root not in _process_temp_dirs:
            _process_temp_dirs[root] = _process_exit_stack.enter_context(
                temporary_folder(spark, root)
            )
        return _process_temp_dirs[root]


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path, cleaned up when the enclosing scope or the process exits."""
    return f"{_SCOPE.get() or _get_process_temp_dir(spark)}/{prefix}-{uuid4().hex}"


def create_process_scoped_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Create a shared file that is kept until process exit, and return its path.

    The file must outlive any scratch scope because newly started executors fetch every file ever
    added to the Spark context.
    """
    folder = Folder(spark, _get_process_temp_dir(spark))
    name = f"{uuid4().hex}{suffix}"
    folder.create_bytes(name, content)
    return f"{folder.path}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within the block on exit.

    DataFrames built in the block must not be used after it, unless they read published tables.
    """
    with temporary_folder(spark, _get_scratch_root(spark)) as scope_dir:
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def in_own_scope(job: Callable) -> Callable:
    """Decorate a job to run in its own ``scratch_scope``.

    The job must take a warehouse as its first argument and return only published data.
    """

    @wraps(job)
    def wrapper(warehouse, *args, **kwargs):
        with scratch_scope(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Eagerly compute ``rows`` once and return a DataFrame with truncated lineage.

    The result is stored as Parquet, which enables column pruning downstream and gives Spark an
    accurate size for broadcast decisions. ``split_by`` partitions the output by a low-cardinality
    column to enable partition pruning.
    """
    path = create_scratch_dir(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=split_by, compression=CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized ``rows`` and an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]
