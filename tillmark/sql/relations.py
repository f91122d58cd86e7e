"""Views backing the SQL table functions. Each is a lazy plan that runs only when queried.

Each domain has *result* views for parameterless functions and *base* views for parameterized ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.exact import Ratio, round_discount_up
from tillmark.functions.times import timestamp
from tillmark.operators.retail import customers, groups, offers, products
from tillmark.operators.retail.facts import (
    PAIR_KEY,
    compute_group_facts_by_day,
    partition_sales_by_day,
)
from tillmark.operators.retail.history import is_in_history
from tillmark.operators.school import attendance, reviews, social
from tillmark.operators.skew import lookup
from tillmark.plans.analysis import RetailAnalysis
from tillmark.plans.intake import XP_QUARANTINE, XP_TABLE, get_effective_events
from tillmark.plans.ledger import LEDGER, LEDGER_STARTS
from tillmark.plans.school import REPORTS, SchoolReports
from tillmark.schemas import RETAIL_SETTINGS, RETAIL_TABLES, SCHOOL_TABLES
from tillmark.sources.warehouse import Warehouse

SCHOOL_INPUTS = {*SCHOOL_TABLES, LEDGER, LEDGER_STARTS, XP_TABLE, XP_QUARANTINE}
RETAIL_INPUTS = {*RETAIL_TABLES, *RETAIL_SETTINGS}

_PLAIN_REPORTS = (
    "review_outcomes",
    "review_success_rate",
    "top_task_per_day",
    "last_review_duration",
    "birthday_reviews",
    "passed_tasks_xp",
    "total_xp",
    "max_xp_peer",
    "most_tasks_peer",
    "points_signed",
    "points_balance",
    "early_entries_by_month",
    "campus_occupancy",
)

Relations = dict[str, DataFrame]


def build_school_relations(warehouse: Warehouse) -> tuple[Relations, Relations]:
    reports = SchoolReports(warehouse)
    peer_links = warehouse["peer_links"]
    swipes = warehouse["time_tracking"]
    result_views = {name: REPORTS[name](reports) for name in _PLAIN_REPORTS} | {
        "points_balance_from_signed": reports.points_balance(from_signed=True),
        "recommended_reviewer": social.find_recommended_reviewers(
            peer_links, lazily=True
        ),
    }
    graded_checks = reviews.grade_checks(
        warehouse["checks"], get_effective_events(warehouse), warehouse["tasks"]
    )
    return result_views, {
        **{
            name: warehouse[name]
            for name in ("peers", "tasks", "checks", "time_tracking")
        },
        "opening_runs": reviews.compute_opening_streaks(graded_checks),
        "friend_counts": social.count_friends_per_reading(
            warehouse["peers"], peer_links
        ),
        "daily_presence": attendance.compute_daily_presence(swipes),
        "daily_absence": attendance.compute_daily_absence(swipes),
    }


def _shared(df: DataFrame) -> DataFrame:
    """Add an optimization barrier to enable exchange reuse, leaving the rows unchanged.

    A generator blocks predicate pushdown and column pruning, so all function calls in a statement
    have identical shuffles below it and Spark runs each shuffle only once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def build_retail_relations(
    warehouse: Warehouse, as_of: datetime
) -> tuple[Relations, Relations]:
    analysis = RetailAnalysis(warehouse, as_of)
    catalogue = warehouse["product_grid"]
    customer_activity = customers.aggregate_customer_activity(
        analysis.cards, analysis.transactions
    )
    sales_by_day = partition_sales_by_day(analysis.line_sales(), customer_activity)
    sales = _shared(sales_by_day).drop("day", "salt")
    facts = _shared(compute_group_facts_by_day(sales_by_day, as_of))
    store_activity = analysis.store_activity
    interval = customers.visit_interval()
    best_margin_skus = products.get_best_margin_skus(
        warehouse["store_prices"], catalogue
    )
    sku_shares = products.compute_sku_shares(
        warehouse["receipt_lines"], analysis.transactions, catalogue
    )
    result_views = {
        "customers_view": customers.build_customer_profiles(
            store_activity, as_of, analysis.segment_numbers, lazily=True
        ),
        "purchase_history": analysis.purchase_history(),
        "periods_view": analysis.periods(),
        "reward_candidates": offers.reward_candidates(facts),
        "best_margin_sku": best_margin_skus,
        "sku_share_in_group": sku_shares,
    }

    share_pct = Ratio(F.col("sku_transactions"), F.col("group_transactions")).times(100)
    promotable_skus = catalogue.join(sku_shares.drop("group_id"), "sku_id").select(
        "sku_id", "sku_name", share_pct.rounded_up().alias("sku_share")
    )
    dated_transactions = analysis.transactions.dropna(subset="transaction_datetime")
    return result_views, {
        "history": sales.where(is_in_history(as_of)).withColumn(
            "as_of", timestamp(as_of)
        ),
        "groups": groups.groups_view(facts),
        "reward_options": lookup(
            offers.build_reward_options(facts),
            products.get_group_names(catalogue),
            ["group_id"],
            "left",
        ),
        "habits": facts.select(
            *PAIR_KEY,
            groups.affinity().sort_key().alias("affinity"),
            groups.churn().rounded_up().alias("churn"),
            groups.stability().rounded_down().alias("stability"),
            round_discount_up(F.col("min_discount"))
            .cast("long")
            .alias("offer_discount_depth"),
        ),
        "purchases": customers.join_card_holders(
            analysis.cards, dated_transactions
        ).withColumn(
            "newest_day", offers.get_latest_transaction_day(dated_transactions)
        ),
        "stores": store_activity.select("customer_id", "customer_primary_store"),
        "visits": analysis.activity.select(
            "customer_id",
            interval.numerator.alias("span"),
            interval.denominator.alias("visits"),
        ),
        "shelves": lookup(best_margin_skus, promotable_skus, ["sku_id"]),
    }
