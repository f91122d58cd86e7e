"""Validate incoming rows before they are loaded into a table."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.skew import with_membership
from tillmark.schemas import TableSchema

ACCEPTED = "accepted"
MALFORMED = "malformed"
ORPHAN = "orphan"
DUPLICATE_KEY = "duplicate_key"


def build_verdict(**violations: Column) -> Column:
    """Return the name of the first violation whose condition is true, or ``accepted``."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items()),
        F.lit(ACCEPTED),
    )


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def validate_lines(
    parsed: DataFrame, schema: TableSchema, keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate each parsed line independently and add a ``verdict`` column.

    ``keys`` maps table names to existing keys, for each parent and for this table if it has a key.
    """
    flagged = parsed
    orphan_conditions = []
    key_columns = [schema.key] if schema.key else []
    for column, parent in schema.parents.items():
        flagged = with_membership(flagged, column, keys[parent], f"_found_{column}")
        orphan_conditions.append(F.isnotnull(column) & ~F.col(f"_found_{column}"))
    for column in key_columns:
        flagged = with_membership(
            flagged, column, keys[schema.name], f"_stored_{column}"
        )
    verdict = build_verdict(
        malformed=F.isnotnull("reason"),
        null_key=_any_of([F.isnull(column) for column in key_columns]),
        broken_rule=_any_of([~F.expr(rule) for rule in schema.rules.values()]),
        orphan=_any_of(orphan_conditions),
        duplicate_key=_any_of([F.col(f"_stored_{column}") for column in key_columns]),
    )
    return flagged.select(*parsed.columns, verdict.alias("verdict"))


def reject_duplicate_keys(validated: DataFrame, *key_columns: str) -> DataFrame:
    """Mark all but the earliest accepted line for each key as ``duplicate_key``.

    The earliest lines are joined back on ``line_id`` rather than the key to avoid hot-key skew.
    """
    first_lines = (
        validated.where(is_accepted())
        .groupBy(*key_columns)
        .agg(F.min("line_id").alias("line_id"))
    )
    is_duplicate = is_accepted() & ~F.col("_first")
    return (
        with_membership(validated, "line_id", first_lines.select("line_id"), "_first")
        .withColumn(
            "verdict", F.when(is_duplicate, DUPLICATE_KEY).otherwise(F.col("verdict"))
        )
        .drop("_first")
    )
