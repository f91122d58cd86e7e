"""Standard dates and parameters for the built-in queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tillmark.operators.retail.groups import MarginMethod
from tillmark.operators.retail.offers import (
    Campaign,
    CheckTarget,
    CrossSellLimits,
    RewardLimits,
)
from tillmark.plans.retail import OfferSettings
from tillmark.scratch import create_scratch_dir
from tillmark.sources.warehouse import Warehouse

ANALYSIS_DATE = datetime(2022, 8, 31, 12)
PREVIOUS_ANALYSIS_DATE = datetime(2022, 2, 28, 12)
NEXT_ANALYSIS_DATE = datetime(2022, 10, 1)
CHURN_FORECAST_TIME = datetime(2022, 6, 2, 12)

MARGIN = MarginMethod(days=200, purchases=100)
PERIOD_TARGET = CheckTarget(
    "period",
    coefficient=1.15,
    first_day=date(2020, 10, 10),
    last_day=date(2022, 10, 10),
)
OFFERS = OfferSettings(
    Campaign(datetime(2022, 9, 1), datetime(2022, 10, 1), added_visits=1),
    CheckTarget("count", coefficient=1.15, count=100),
    RewardLimits(max_churn=3, max_discount_share=70, margin_share=30),
    CrossSellLimits(
        groups=5, max_churn=3, max_stability=0.5, max_sku_share=100, margin_share=30
    ),
)
# Parameter grid of reward limits; every combination is evaluated.
SCENARIO_LIMITS = {
    "churn_limit": [1, 2, 3, 5, 10],
    "share_limit": [30, 50, 70, 100],
    "margin_share": [10, 20, 30],
}

TODAY = date(2023, 3, 11)
DAILY_REPORTS = {
    "points_signed": {},
    "passed_tasks_xp": {},
    "stayed_all_day": {},
    "review_success_rate": {},
    "points_balance": {},
    "top_task_per_day": {},
    "last_review_duration": {},
    "block_completers": {"block": "K"},
    "recommended_reviewer": {},
    "block_overlap": {"block1": "DB", "block2": "NET"},
    "most_friends": {"count": 3},
    "birthday_reviews": {},
    "total_xp": {},
    "passed_two_not_third": {
        "first": "K2_text+",
        "second": "K3_ledger",
        "third": "K4_grids",
    },
    "task_depth": {},
    "lucky_days": {"min_run": 2},
    "most_tasks_peer": {},
    "max_xp_peer": {},
    "longest_presence": {},
    "early_arrivers": {"before": "17:30:00", "min_entries": 3},
    "frequent_leavers": {"days": 10, "allowed_exits": 1},
    "last_arrival": {},
    "long_absences": {"minutes": 10},
    "early_entries_by_month": {},
}


def create_sandbox_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded from ``data_dir`` without modifying the source tables."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), source=data_dir)
