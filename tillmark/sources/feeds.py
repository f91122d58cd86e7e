"""Read incoming delimited feeds and parse their lines into typed rows.

By default, a feed has no header and its values are not quoted, escaped or trimmed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.fields import NULL_MARKER
from tillmark.operators.ordering import (
    partition_by_range,
    row_index_in_partition,
    with_running_totals,
)
from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import IMPORT_LINES, TableSchema
from tillmark.scratch import materialize
from tillmark.sources.delimited import DEFAULT_DIALECT, Dialect

LINE_COLUMNS = tuple(IMPORT_LINES.fields)

_SPLIT_KEY = ["feed", "file_name", "split_start"]


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each feed's file, directory or glob, numbering lines by file name and position.

    Large files are read in parallel splits. A line's number is the line count of the preceding
    splits plus its position in its own split, which avoids sorting the text. ``line_id`` is
    global across files, while ``line_no`` restarts in each file.
    """
    feed_dfs = [
        spark.read.text(path).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            row_index_in_partition().alias("row"),
            F.col("value").alias("line_text"),
        )
        for feed, path in paths.items()
    ]
    lines = materialize(union_by_name(feed_dfs))
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.max("row").alias("last_row")
    )
    split_offsets = with_running_totals(
        partition_by_range(splits, _SPLIT_KEY), _SPLIT_KEY, {"last_id": F.col("size")}
    )
    file_window = Window.partitionBy("feed", "file_name").orderBy("split_start")
    split_offsets = split_offsets.withColumn("last_no", F.sum("size").over(file_window))
    return lookup(lines, split_offsets, _SPLIT_KEY).selectExpr(
        "last_id - last_row + row AS line_id",
        *LINE_COLUMNS[1:],
        "last_no - last_row + row AS line_no",
    )


def filter_lines_by_feed(lines: DataFrame, *feeds: str) -> DataFrame:
    return lines.where(F.col("feed").isin(*feeds))


def parse_feed(
    lines: DataFrame, layout: TableSchema, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Parse one feed's lines into typed columns.

    Malformed lines have null fields and a ``reason`` of ``field_count`` or ``bad_value``. For
    ``bad_value``, ``field_no`` is the 1-based position of the first invalid field.
    """
    text_format = dialect.of(layout)
    typed_cols = []
    invalid_positions = []
    for index, (name, field_type) in enumerate(layout.fields.items()):
        cell = F.get("cells", index)
        text = text_format.cell_text(cell, field_type)
        typed_cols.append(
            field_type.from_feed(text, is_export=dialect.escaped).alias(name)
        )
        invalid_positions.append(
            F.when(F.isnull(name) & (cell != NULL_MARKER), index + 1)
        )
    has_all_fields = F.size("cells") == len(typed_cols)
    reason = F.when(~has_all_fields, "field_count").when(
        F.isnotnull("field_no"), "bad_value"
    )
    # Generators block predicate pushdown, so each line is split and parsed only once.
    return (
        filter_lines_by_feed(lines, layout.name)
        .withColumn("cells", F.explode(F.array(text_format.split(F.col("line_text")))))
        .select("*", F.inline(F.array(F.struct(*typed_cols))))
        .withColumn("field_no", F.when(has_all_fields, F.coalesce(*invalid_positions)))
        .withColumn("reason", reason)
        .selectExpr(
            *(name for name in lines.columns if name in (*LINE_COLUMNS, "line_key")),
            "reason",
            "field_no",
            *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in layout.fields),
        )
    )


def well_formed(parsed: DataFrame, layout: TableSchema) -> DataFrame:
    """Return ``line_id`` and the typed columns for lines that parsed successfully."""
    return parsed.where("reason IS NULL").select("line_id", *layout.fields)
