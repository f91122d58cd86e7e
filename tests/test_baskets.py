"""Tests interval joins, basket gaps, daily sales and reward scenarios against Python references."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import CUTOFF, generate_edge_case_tables
from tests.helpers import assert_scalable_plan, collect_sorted_rows
from tillmark.functions.times import MICROS_PER_DAY, duration_to_micros
from tillmark.operators.intervals import join_intervals
from tillmark.operators.retail import scenarios
from tillmark.operators.retail.offers import RewardLimits
from tillmark.plans.retail import plan_campaign
from tillmark.queries import retail

TABLES = generate_edge_case_tables(seed=1)


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


@pytest.fixture(scope="module")
def shop():
    """Return the purchase ``history`` and metrics for each discounted (customer, group) pair."""
    customer_by_card = {card: customer for card, customer, *_ in TABLES["cards"]}
    group_by_sku = {sku: group for sku, _, group, _ in TABLES["product_grid"]}
    purchases = {
        txn_id: (customer_by_card[card], timestamp, store)
        for txn_id, card, _, timestamp, store in TABLES["card_transactions"]
        if customer_by_card.get(card) is not None
    }
    lines = defaultdict(list)
    discount_counts = defaultdict(int)
    discount_rates = defaultdict(list)
    for txn_id, sku, quantity, gross, paid, discount in TABLES["receipt_lines"]:
        if txn_id not in purchases or sku not in group_by_sku:
            continue
        (customer, timestamp, store), is_discounted = (
            purchases[txn_id],
            Decimal(discount or 0) > 0,
        )
        discount_counts[customer, group_by_sku[sku]] += is_discounted
        for *price_key, unit_cost, _ in TABLES["store_prices"]:
            if (
                price_key == [store, sku]
                and store is not None
                and timestamp
                and timestamp <= CUTOFF
            ):
                line_cost = (
                    None
                    if None in (quantity, unit_cost)
                    else Decimal(quantity) * Decimal(unit_cost)
                )
                lines[customer, group_by_sku[sku], txn_id, timestamp].append(
                    (line_cost, gross, paid)
                )
                if is_discounted:
                    rate = Fraction(discount) / gross if gross else None
                    discount_rates[customer, group_by_sku[sku]].append(rate)
    history = {
        key: tuple(map(total, zip(*amounts, strict=True)))
        for key, amounts in lines.items()
    }

    def compute_metrics(pair):
        pair_history = {
            key[3:] + key[2:3]: sums for key, sums in history.items() if key[:2] == pair
        }
        first = min(pair_history)[0]
        last = max(pair_history)[0]
        rows_in_period = sum(
            key[0] == pair[0] and first <= key[3] <= last for key in history
        )
        period_micros = duration_to_micros(last - first) + MICROS_PER_DAY
        return SimpleNamespace(
            first=first,
            last=last,
            affinity=Fraction(len(pair_history), rows_in_period),
            churn=Fraction(
                duration_to_micros(CUTOFF - last) * len(pair_history), period_micros
            ),
            share=Fraction(100 * discount_counts[pair], len(pair_history)),
            discount=min(
                (rate for rate in discount_rates[pair] if rate is not None), default=0
            ),
            net=sum(
                paid - cost
                for cost, _, paid in pair_history.values()
                if None not in (cost, paid)
            ),
            spending=[
                gross for _, gross, _ in pair_history.values() if gross is not None
            ],
        )

    pairs = {
        pair: compute_metrics(pair) for pair in discount_rates if pair[1] is not None
    }
    return SimpleNamespace(history=history, pairs=pairs)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_points_to_containing_intervals(spark, spread_out, how):
    rng = Random(6)
    keys = [0, 0, 0, 1, 2, 3, None]
    times = [*range(-40, 40), None]
    points = [(rng.choice([*keys, 9]), rng.choice(times[10:])) for _ in range(400)]
    intervals = [
        (rng.choice(keys), *rng.choices([*times, 999], k=2)) for _ in range(60)
    ]
    intervals.append((0, 5, 5))

    def make_df(rows, *columns):
        return spark.createDataFrame(
            pa.table(list(zip(*rows, strict=True)), list(columns))
        )

    def find_intervals(key, timestamp):
        candidates = (
            interval
            for interval in intervals
            if interval[0] == key and None not in (*interval, timestamp)
        )
        matches = [
            interval[1:]
            for interval in candidates
            if interval[1] <= timestamp <= interval[2]
        ]
        return matches or [(None, None)] * (how == "left")

    joined = join_intervals(
        make_df(points, "k", "t"), make_df(intervals, "k", "a", "b"), *"ktab", how
    )
    expected = [
        (*point, *interval) for point in points for interval in find_intervals(*point)
    ]
    assert sorted(collect_sorted_rows(joined), key=repr) == sorted(expected, key=repr)


def test_interval_join_spreads_hot_key_across_partitions(spark, spread_out, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    points = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS t")
    intervals = spark.range(30_000).selectExpr("id AS k", "0 AS a", "30000 AS b")
    joined = join_intervals(points, intervals, *"ktab")
    assert_scalable_plan(joined)
    sizes = [
        size
        for _, size in collect_sorted_rows(
            joined.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 3000


def test_basket_gaps(spark, awkward_dir, shop):
    expected = []
    for txn_id, customer, timestamp in sorted(
        {(key[2], key[0], key[3]) for key in shop.history}
    ):
        active = [
            (-metrics.affinity, group)
            for (pair_customer, group), metrics in shop.pairs.items()
            if pair_customer == customer and metrics.first <= timestamp <= metrics.last
        ]
        missing = [
            entry
            for entry in active
            if (customer, entry[1], txn_id, timestamp) not in shop.history
        ]
        _, top_missing_group = min(missing, default=(None, None))
        expected.append(
            (txn_id, customer, len(active), len(missing), top_missing_group)
        )
    assert collect_sorted_rows(retail.basket_gaps(spark, awkward_dir)) == expected


def test_daily_store_sales(spark, awkward_dir):
    receipts_by_store_day = defaultdict(list)
    for txn_id, _, _, timestamp, store in TABLES["card_transactions"]:
        lines = [line for line in TABLES["receipt_lines"] if line[0] == txn_id]
        receipts_by_store_day[store, timestamp and timestamp.date()].append(lines)
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(retail.daily_store_sales(spark, awkward_dir))
    } == {
        store_day: (
            len(receipts),
            sum(any(Decimal(line[5] or 0) > 0 for line in lines) for lines in receipts),
            sum(map(len, receipts)),
            *(total(line[i] for lines in receipts for line in lines) for i in (3, 4)),
        )
        for store_day, receipts in receipts_by_store_day.items()
    }


def test_scenarios_match_reference_across_multiple_blocks(
    spark, awkward_warehouse, shop, spread_out, monkeypatch, scalable_plans_only
):
    def select_rewards(*limits):
        best_by_customer, (churn_limit, share_limit, margin_limit) = {}, limits
        for (customer, group), metrics in (
            shop.pairs.items() if None not in limits else ()
        ):
            rounded_discount = metrics.discount * 100 // 5 * 5
            is_eligible = (
                metrics.churn <= Fraction(str(churn_limit))
                and metrics.share < share_limit
                and metrics.net > 0
            )
            if (
                is_eligible
                and metrics.discount >= Fraction(1, 200)
                and rounded_discount < margin_limit
            ):
                cost = (
                    max(rounded_discount, 5)
                    * sum(metrics.spending)
                    / len(metrics.spending)
                    / 100
                )
                candidate = metrics.discount, group, max(rounded_discount, 5), cost
                best_by_customer[customer] = min(
                    best_by_customer.get(customer, candidate), candidate
                )
        return best_by_customer

    monkeypatch.setattr(scenarios, "_BLOCK_SCENARIOS", 16)
    grid = [
        *product([0.0, 0.1, 2.5, 99.0], [50, 51, 101, None], [5, 15, 16]),
        (0.1, 50, 5),
    ]
    table = pa.table(
        [range(len(grid)), *zip(*grid, strict=True)], ["name", *scenarios.LIMIT_COLUMNS]
    )
    baseline_limits = RewardLimits(2.5, 101, 15)
    baseline_rewards = select_rewards(2.5, 101, 15)
    plan_campaign(
        awkward_warehouse, spark.createDataFrame(table), baseline_limits, CUTOFF
    )
    for row, limits in zip(
        collect_sorted_rows(awkward_warehouse["offer_scenarios"]), grid, strict=True
    ):
        rewards = select_rewards(*limits)
        assignments = (
            {(customer, reward[1]) for customer, reward in side.items()}
            for side in (rewards, baseline_rewards)
        )
        changed_customers = {
            customer for customer, _ in set.symmetric_difference(*assignments)
        }
        avg_depth = (
            sum(reward[2] for reward in rewards.values()) / len(rewards)
            if rewards
            else None
        )
        cost = sum(reward[3] for reward in rewards.values())
        assert row[1:] == pytest.approx(
            (*limits, len(rewards), avg_depth, cost, len(changed_customers))
        )
    assert len(baseline_rewards) > 10
