"""Ingestion and export jobs, including the write path for the school tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import intake
from tillmark.plans.exports import DELIMITED_FORMAT, export
from tillmark.plans.ledger import settle_ledger
from tillmark.plans.retail import publish_views
from tillmark.plans.school_history import load_history
from tillmark.queries.standard import (
    ANALYSIS_DATE,
    NEXT_ANALYSIS_DATE,
    create_sandbox_warehouse,
)
from tillmark.schemas import RETAIL_FEEDS, RETAIL_TABLES, SCHOOL_FEEDS, SCHOOL_TABLES
from tillmark.scratch import create_scratch_dir
from tillmark.sources.delimited import FORMATS, EscapedText
from tillmark.sources.feeds import parse_feed
from tillmark.sources.warehouse import Warehouse


def school_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the school history into an empty warehouse; return each row's verdict."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    return load_history(warehouse, Warehouse(spark, data_dir))


def retail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the retail tables as CSV and TSV, then read the files back and summarize them."""
    export_dir = create_scratch_dir(spark, "export")
    return export(Warehouse(spark, data_dir), RETAIL_TABLES, export_dir, FORMATS).drop(
        "secs_total"
    )


def peer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the school tables as space-delimited text, then read it back and summarize it."""
    export_dir = create_scratch_dir(spark, "export")
    formats = {DELIMITED_FORMAT: EscapedText(" ")}
    summary_df = export(Warehouse(spark, data_dir), SCHOOL_TABLES, export_dir, formats)
    return summary_df.drop("file_format", "amount_total")


def ingest_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record pending review calls as checks and events; return the outcome of each call."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    outcomes = intake.record_review_calls(warehouse, warehouse["import_lines"])
    return outcomes.select("line_id", "verdict", "check_id", "event_id")


def ingest_autotest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record pending autotest calls as events; return the outcome of each call."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    outcomes = intake.record_autotest_calls(warehouse, warehouse["import_lines"])
    return outcomes.drop("peer", "task")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one point per review start into the stored transfers; return the updated ledger."""
    return settle_ledger(create_sandbox_warehouse(spark, data_dir))


def review_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record pending review calls and their point transfers in one commit; return peer balances."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return intake.ingest_reviews(warehouse, warehouse["import_lines"])


def xp_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept XP claims for passed checks if within the task's maximum; return all verdicts."""
    return intake.validate_xp_claims(create_sandbox_warehouse(spark, data_dir))
