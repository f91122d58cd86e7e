"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import quality
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import FEEDS, RETAIL_TABLES, SCHOOL_TABLES
from tillmark.sources.feeds import parse_feed, well_formed
from tillmark.sources.warehouse import Warehouse


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be null or duplicated if pending feeds were appended unvalidated."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse["import_lines"]
    return union_by_name(
        quality.find_key_violations(
            name, warehouse[name], well_formed(parse_feed(lines, layout), layout)
        )
        for name, layout in FEEDS.items()
        if layout.key
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row in the retail and school tables."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_orphan_keys(
        {name: warehouse[name] for name in RETAIL_TABLES | SCHOOL_TABLES}
    )


def dq_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school rows that violate a value constraint."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_value_violations(
        warehouse["tasks"], warehouse["check_events"], warehouse["time_tracking"]
    )


def dq_customer_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a malformed name, surname, email or phone number."""
    return quality.find_customer_format_violations(Warehouse(spark, data_dir)["cards"])


def dq_review_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks whose start and finish events violate the review protocol."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_review_protocol_violations(
        warehouse["checks"], warehouse["check_events"]
    )


def dq_attendance_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a peer has unpaired entries or exits."""
    return quality.find_unpaired_swipe_days(Warehouse(spark, data_dir)["time_tracking"])


def dq_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose total cannot be reconciled with their receipt lines."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_receipt_mismatches(
        warehouse["card_transactions"], warehouse["receipt_lines"]
    )


def dq_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales dropped or duplicated in the purchase history by missing or duplicate prices."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_price_gaps(
        warehouse["card_transactions"],
        warehouse["receipt_lines"],
        warehouse["store_prices"],
    )
