"""Export tables as delimited files and verify that they round-trip without data loss."""

from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from functools import reduce
from itertools import product
from operator import add
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillmark.files import Folder, temporary_folder
from tillmark.functions.checksum import checksum
from tillmark.functions.exact import MONEY_TOTAL_TYPE
from tillmark.functions.fields import AMOUNT, CLOCK, STATUS, TEXT
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import TableSchema, table_layout
from tillmark.scratch import materialize_with_metric
from tillmark.session import map_concurrently
from tillmark.sources.delimited import EscapedText, FileFormat, get_file_format
from tillmark.sources.warehouse import Warehouse

DELIMITED_FORMAT = "txt"
# The empty marker file that identifies an export, and the archive folder for replaced exports.
_MARKER, _REPLACED = "_EXPORT", "_replaced"


class LossyExportError(RuntimeError):
    """Raised when the rows read back from an export differ from the rows written."""


def _compute_export_stats(df: DataFrame, schema: TableSchema) -> DataFrame:
    def sum_all(exprs: Iterable[Column]) -> Column:
        return reduce(add, (F.zeroifnull(F.sum(expr)) for expr in exprs), F.lit(0))

    return df.agg(
        F.count("*").alias("row_count"),
        sum_all(F.isnull(name).cast("int") for name in schema.fields).alias(
            "null_cells"
        ),
        sum_all(map(F.length, schema.columns_of(TEXT, STATUS)))
        .cast("long")
        .alias("text_chars"),
        sum_all(map(F.col, schema.columns_of(AMOUNT)))
        .cast(MONEY_TOTAL_TYPE)
        .alias("amount_total"),
        sum_all(map(F.col, schema.columns_of(CLOCK))).cast("long").alias("secs_total"),
        checksum(list(schema.fields)).alias("checksum"),
    )


def get_export_folder(
    path: str, table: str, format_name: str = DELIMITED_FORMAT
) -> str:
    """Return the path of the dedicated folder for a table's export."""
    return f"{path}/{table}.{format_name}"


def _promote_staged_folders(target: Folder, staged_paths: Mapping[str, str]) -> None:
    """Move each staged folder to its final path, rolling back all moves on failure."""
    backup_root = f"{_REPLACED}/{uuid4().hex}"
    with ExitStack() as rollback:
        for dest, src in staged_paths.items():
            backup = f"{backup_root}/{dest.rpartition('/')[2]}"
            for move in (
                [(dest, backup), (src, dest)] if target.holds(dest) else [(src, dest)]
            ):
                target.move(*move)
                rollback.callback(target.move, *reversed(move))
        rollback.pop_all()


def export(
    warehouse: Warehouse,
    tables: Iterable[str],
    path: str,
    formats: Mapping[str, FileFormat],
) -> DataFrame:
    """Write each table in each format to ``path/<table>.<format>/`` and return read-back stats.

    Each export is read back and verified against its table by checksum. Previous exports are
    replaced only if all checksums match, and are archived under ``path/_replaced/``. A failed run
    leaves them in place. A non-empty destination that is not an export raises ``FileExistsError``.
    """
    spark = warehouse.spark
    target = Folder(warehouse.spark, str(path))
    exports = {
        get_export_folder(target.path, schema.name, format_name): (schema, format_name)
        for schema, format_name in product(map(table_layout, tables), formats)
    }
    for dest in filter(target.holds, exports):
        if not target.holds(f"{dest}/{_MARKER}") and not Folder(spark, dest).is_empty():
            raise FileExistsError(f"{dest} exists and is not an export")

    def write_and_verify(dest: str) -> DataFrame:
        (schema, format_name), staged_path = exports[dest], staged_paths[dest]
        df = warehouse[schema.name]
        write_metrics = Observation()
        observed_df = df.observe(
            write_metrics, checksum(list(schema.fields)).alias("checksum")
        )
        formats[format_name].write(observed_df, schema, staged_path)
        stats_df, read_checksum = materialize_with_metric(
            _compute_export_stats(
                formats[format_name].read(spark, schema, staged_path), schema
            ),
            F.max("checksum"),
        )
        if read_checksum != write_metrics.get["checksum"]:
            raise LossyExportError(
                f"the {format_name} files do not hold the rows of {schema.name}"
            )
        Folder(spark, staged_path).create_bytes(_MARKER, b"")
        label_cols = [
            F.lit(schema.name).alias("table_name"),
            F.lit(format_name).alias("file_format"),
        ]
        return stats_df.select(*label_cols, "*").drop("checksum")

    with temporary_folder(spark, f"{target.path}/_staging") as staging_root:
        staged_paths = {dest: f"{staging_root}/{i}" for i, dest in enumerate(exports)}
        stats_dfs = map_concurrently(spark, write_and_verify, exports)
        _promote_staged_folders(target, staged_paths)
    return union_by_name(stats_dfs)


def export_table(
    warehouse: Warehouse, table: str, path: str, format_name: str
) -> DataFrame:
    """Export one table as ``csv`` or ``tsv``."""
    return export(warehouse, [table], path, {format_name: get_file_format(format_name)})


def export_delimited(
    warehouse: Warehouse, table: str, path: str, delimiter: str = " "
) -> DataFrame:
    """Export one table as text with any one-character delimiter."""
    return export(warehouse, [table], path, {DELIMITED_FORMAT: EscapedText(delimiter)})
