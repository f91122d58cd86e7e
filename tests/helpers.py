"""Helpers for building small test tables and comparing results."""

import re
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillmark.schemas import STORED_TABLES

# Make small data behave like large data: disable broadcast joins and partition coalescing.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

# Omit the segments lookup table, because an empty one would leave every segment unnumbered.
EMPTY_TABLES = {name: [] for name in STORED_TABLES if name != "segments"}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema; missing trailing fields are null."""
    columns = {}
    for i, (column, field_type) in enumerate(STORED_TABLES[name].fields.items()):
        values = [row[i] if i < len(row) else None for row in rows]
        if field_type.sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[field_type.sql_type])
    return pa.table(columns)


def write_tables(output_dir, **tables):
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = _to_arrow(result)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_results_equal(actual, expected):
    """Assert equal columns, types and rows, ignoring row order, with a tolerance for doubles."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-10, abs=1e-12)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert actual.num_rows == expected.num_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_moved(spark):
    """Collect row counts for the block's jobs: ``read`` (from files), ``shuffled`` and ``wrote``.

    ``most_in_a_task()`` returns the maximum number of shuffle records read by a single task.
    Uses a dedicated status store, because the session's store evicts stages during long runs.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    retain_all_conf = context.getConf().set("spark.ui.retainedStages", str(2**31 - 1))
    store_factory = getattr(
        getattr(jvm.org.apache.spark.status, "AppStatusStore$"), "MODULE$"
    )
    store = store_factory.createLiveStore(retain_all_conf, jvm.scala.Option.empty())
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(store.listener().get())
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(store.listener().get())
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    jvm_stages = store.stageList(
        None, False, False, no_quantiles, jvm.java.util.ArrayList()
    )
    stages = [jvm_stages.apply(i) for i in range(jvm_stages.size())]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.wrote = sum(stage.outputRecords() for stage in stages)

    def get_max_task_shuffle_records():
        max_quantile = spark.sparkContext._gateway.new_array(jvm.double, 1)
        max_quantile[0] = 1.0
        summaries = [
            store.taskSummary(stage.stageId(), stage.attemptId(), max_quantile)
            for stage in stages
        ]
        shuffle_reads = [
            summary.get().shuffleReadMetrics()
            for summary in summaries
            if summary.isDefined()
        ]
        return max(shuffle_read.readRecords().head() for shuffle_read in shuffle_reads)

    metrics.most_in_a_task = get_max_task_shuffle_records


def assert_scalable_plan(df):
    """Assert the plan has no cross join, Python UDF, or single-partition window or sort."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan)


def make_table_df(spark, name, rows):
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), STORED_TABLES[name].ddl)


def make_import_lines_df(spark, *lines):
    """Build a DataFrame of pending import lines, numbered from 1, from ``(feed, text)`` pairs."""
    rows = [
        (line_id, "drop.txt", feed, text)
        for line_id, (feed, text) in enumerate(lines, start=1)
    ]
    return make_table_df(spark, "import_lines", rows)
