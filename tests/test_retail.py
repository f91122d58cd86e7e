"""Tests for retail business rules on hand-written rows and for retail job behaviour."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import collect_sorted_rows
from tillmark import Reading, Warehouse
from tillmark.operators.retail import customers
from tillmark.operators.retail.groups import MarginMethod
from tillmark.operators.retail.offers import (
    Campaign,
    CheckTarget,
    CrossSellLimits,
    RewardLimits,
)
from tillmark.plans.analysis import RetailAnalysis
from tillmark.plans.retail import OfferSettings, settle_offers
from tillmark.queries.standard import ANALYSIS_DATE
from tillmark.queries.statements import statement


def days_ago(days):
    return ANALYSIS_DATE - timedelta(days=days)


@pytest.fixture
def analysis_of(warehouse_of):
    """Return a RetailAnalysis factory for ``(customer, total, days ago, store)`` purchases.

    Transaction IDs are assigned sequentially from 0.
    """

    def make_analysis(purchases, reading=Reading.CODE, **tables):
        warehouse = warehouse_of(
            cards=[
                (customer, customer)
                for customer in {purchase[0] for purchase in purchases}
            ],
            card_transactions=[
                (txn_id, customer, total, days_ago(days), store)
                for txn_id, (customer, total, days, store) in enumerate(purchases)
            ],
            **tables,
        )
        return RetailAnalysis(warehouse, ANALYSIS_DATE, reading)

    return make_analysis


@pytest.mark.parametrize(
    ("count", "high", "medium"), [(2, 0, 0), (9, 0, 3), (180, 18, 45)]
)
def test_tier_sizes_are_exact_and_ties_break_by_lowest_id(
    analysis_of, count, high, medium
):
    profiles_df = analysis_of(
        [(customer, 10, 1, 0) for customer in range(count)]
    ).profiles
    expected = Counter(High=high, Medium=medium, Low=count - high - medium)
    assert [row[2] for row in collect_sorted_rows(profiles_df)] == list(
        expected.elements()
    )


def test_null_averages_rank_last_across_tier_boundaries(analysis_of):
    profiles_df = analysis_of(
        [(customer, -5 if customer == 7 else None, 1, 0) for customer in range(20)]
    ).profiles
    labels = {
        row[0]: row[2] for row in collect_sorted_rows(profiles_df) if row[2] != "Low"
    }
    assert labels == {7: "High", 0: "High"} | dict.fromkeys(range(1, 6), "Medium")


def test_segment_is_null_when_lookup_table_has_no_valid_rows(analysis_of):
    analysis = analysis_of(
        [(7, 1, 1, 0), (7, 1, 3, 0)], segments=[(5, "no", "such", "labels")]
    )
    assert collect_sorted_rows(
        analysis.profiles.select("customer_churn_segment", "customer_segment")
    ) == [("Low", None)]


def test_churn_thresholds_are_inclusive_and_segment_ids_can_be_overridden(analysis_of):
    repeat_purchases = [
        (customer, 1, idle_days + gap, 0)
        for customer, idle_days in enumerate([2, 5, 6])
        for gap in (0, 2)
    ]
    analysis = analysis_of([*repeat_purchases, (3, 1, 9, 0)])
    assert [row[6:9] for row in collect_sorted_rows(analysis.profiles)] == [
        (2.0, "Low", 10),
        (5.0, "Medium", 2),
        (6.0, "High", 3),
        (None, None, None),
    ]
    segment_ids = {("Low", "Rarely", "High"): 99}
    remapped_df = customers.build_customer_profiles(
        analysis.store_activity, ANALYSIS_DATE, segment_ids
    )
    assert [row[8] for row in collect_sorted_rows(remapped_df)] == [
        None,
        None,
        99,
        None,
    ]


def test_primary_store_prefers_last_three_visits_over_most_visited(analysis_of):
    switched_store_purchases = [(0, 1, days, 0 if days < 3 else 7) for days in range(8)]
    tied_store_purchases = [(1, 1, 1, 4), (1, 1, 2, 9)]
    activity_df = analysis_of(
        switched_store_purchases + tied_store_purchases
    ).store_activity
    assert collect_sorted_rows(
        activity_df.select("customer_id", "top_store", "customer_primary_store")
    ) == [
        (0, 7, 0),
        (1, 4, 4),
    ]


@pytest.mark.parametrize(
    ("reading", "indexes", "reward"),
    [
        (Reading.CODE, (3 / 5, 3 / 10, 3 / 4, 2 / 3, 0.03, 0.91, 320), (1, "Tea", 5)),
        (Reading.SPEC, (1.0, 3 / 10, 3 / 4, 1 / 3, 0.03, 0.955, 320), (1, "Tea", 5)),
    ],
)
def test_group_metrics_and_reward_match_worked_example(
    analysis_of, reading, indexes, reward
):
    analysis = analysis_of(
        [(0, 1, days, 0) for days in (10, 8, 1)],
        reading,
        product_grid=[(1, "Green", 1, "Tea"), (2, "Rye", 2, "Bread")],
        store_prices=[(0, 1, "15.5", 100), (0, 2, 1, 2)],
        receipt_lines=[
            (0, 1, 1, 100, 97, 3),
            (0, 1, 1, 100, 85, 15),
            *((txn_id, sku, 1, 100, 100, 0) for txn_id in (1, 2) for sku in (1, 2)),
        ],
    )
    groups = collect_sorted_rows(analysis.groups())
    assert len(groups) == (1 if reading == Reading.CODE else 2)
    assert groups[0][-7:] == pytest.approx(indexes)
    assert collect_sorted_rows(analysis.rewards(RewardLimits())) == [(0, *reward)]


@pytest.mark.parametrize(
    ("reading", "expected"), [(Reading.CODE, 10), (Reading.SPEC, 30)]
)
def test_period_includes_last_day_only_in_spec_mode(analysis_of, reading, expected):
    target = CheckTarget(
        "period", first_day=date(2022, 8, 1), last_day=date(2022, 8, 30)
    )
    analysis = analysis_of([(0, 10, 2, 0), (0, 20, 1, 0), (0, 40, 0, 0)], reading)
    assert analysis.target_totals(target).first()["amount_total"] == expected


def test_hot_customer_in_sample_data_is_split_into_buckets(spark, sample_dir):
    hot_customers = RetailAnalysis(Warehouse(spark, sample_dir), ANALYSIS_DATE).busy
    assert len(hot_customers.ids) == 1 and len(hot_customers.cuts) > 10


def test_groups_exclude_hot_customer_with_no_purchases_by_analysis_date(analysis_of):
    analysis = analysis_of(
        [(0, 1, 1, 0)] + [(1, 1, -1, 0)] * 9,
        product_grid=[(1, None, 1)],
        store_prices=[(0, 1, 1, 2)],
        receipt_lines=[(txn_id, 1, 1, 2, 1, 1) for txn_id in range(10)],
    )
    assert [row[:2] for row in collect_sorted_rows(analysis.groups())] == [(0, 1)]


def test_offers_are_settled_by_first_qualifying_purchase(spark, warehouse_of):
    start = datetime(2022, 9, 1)
    end = datetime(2022, 10, 1)
    one_second = timedelta(seconds=1)
    purchases = [
        (99, start - one_second),
        (19, start),
        (20, end),
        (99, end),
        (99, end + one_second),
    ]
    refunds = [(1, 2, -1, -4), (3, 1, -1, -8)]
    warehouse = warehouse_of(
        cards=[(0, 7), (1, 7)],
        card_transactions=[
            (txn_id, txn_id % 2, *purchase) for txn_id, purchase in enumerate(purchases)
        ],
        product_grid=[(1, None, 1), (2, None, 1), (3, None, 2)],
        receipt_lines=[(2, 1, 1, "0.1"), (2, 2, 1, 10), (2, 3, 1, 5), *refunds],
    )
    offers_df = spark.sql(
        """FROM VALUES (7, 'average_check', 1, NULL, 20, NULL), (7, 'cross_sell', 1, 2, NULL, NULL),
                       (7, 'visit_frequency', 1, NULL, NULL, 3),
                       (8, 'average_check', 1, NULL, 0, NULL)
           AS book(customer_id, offer_kind, group_id, sku_id, required_check_measure,
                   required_transactions_count)
           SELECT *, 5 AS offer_discount_depth"""
    )
    assert collect_sorted_rows(
        settle_offers(warehouse, offers_df, Campaign(start, end))
    ) == [
        (7, "average_check", 1, 5, 3, 2, Decimal("10.1"), Decimal("0.51")),
        (7, "cross_sell", 1, 5, 3, 2, 10, Decimal("0.5")),
        (7, "visit_frequency", 1, 5, 3, 3, -8, 0),
        (8, "average_check", 1, 5, 0, None, 0, 0),
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: CheckTarget("median"),
        lambda: CheckTarget("count", count=0),
        lambda: CheckTarget("period"),
        lambda: CheckTarget(
            "period", first_day=date(2022, 2, 1), last_day=date(2022, 1, 1)
        ),
        lambda: Campaign(datetime(2022, 2, 1), datetime(2022, 1, 1)),
        lambda: RewardLimits(max_churn=-1),
        lambda: RewardLimits(margin_share=float("nan")),
        lambda: CrossSellLimits(groups=0),
        lambda: MarginMethod("period", days=-1),
        lambda: OfferSettings().table_for("visit_frequency"),
        lambda: OfferSettings().table_for("lottery"),
    ],
)
def test_invalid_parameters_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
