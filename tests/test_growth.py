"""Tests how shuffle volume, write volume and partition size scale with input size."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FORCE_SHUFFLE_CONF,
    assert_results_equal,
    rows_moved,
    collect_sorted_rows,
)
from tillmark import Warehouse
from tillmark.operators.retail.customers import join_card_holders
from tillmark.operators.retail.offers import Campaign, build_visit_frequency_offers
from tillmark.operators.sieve import split_by_key_filter
from tillmark.operators.sizing import (
    TASK_BYTES_SETTING,
    partitioned_lookup,
    aggregate_and_lookup,
)
from tillmark.operators.skew import even_cuts
from tillmark.plans.analysis import RetailAnalysis
from tillmark.plans.retail import settle_offers
from tillmark.queries.statements import statement
from tillmark.reading import Reading
from tillmark.scratch import materialize
from tillmark.sources.tables import Replace, Upsert
from tillmark.sql import register_functions

pytestmark = pytest.mark.usefixtures("spread_out", "scalable_plans_only")

MAY = datetime(2022, 5, 1)
JUNE = datetime(2022, 6, 1)


def make_retail_tables(timestamps, customers=1):
    """Build tables with one discounted purchase per timestamp, assigning customers round-robin."""
    purchases = [
        (i, i % customers, 9, timestamp, 0) for i, timestamp in enumerate(timestamps)
    ]
    return {
        "cards": [(card, card) for card in range(customers)],
        "product_grid": [(0, None, 0)],
        "store_prices": [(0, 0, 2, 6)],
        "card_transactions": purchases,
        "receipt_lines": [(i, 0, 1, 6, 5, 1) for i in range(len(purchases))],
    }


def test_key_filter_preserves_all_rows_and_matches_null_and_narrower_type_keys(spark):
    df = spark.range(1000).selectExpr("nullif(id, 7) AS key", "id")
    keys = spark.createDataFrame([(3,), (3,), (None,)], "key int")
    candidate_df, unmatched_df = split_by_key_filter(df, keys, ["key"])
    assert collect_sorted_rows(candidate_df) == [(None, 7), (3, 3)]
    assert collect_sorted_rows(candidate_df.union(unmatched_df)) == collect_sorted_rows(
        df
    )


def test_upsert_too_large_to_broadcast_avoids_shuffling_unchanged_rows(
    warehouse_of, configure
):
    configure({"spark.sql.files.openCostInBytes": "1k"})
    warehouse = warehouse_of()
    existing_df = warehouse.spark.range(20_000).selectExpr("id", "0 AS value")
    warehouse.commit({"numbers": Replace(existing_df, ["id"])})
    updates_df = existing_df.where("id % 100 = 0").selectExpr("id", "1 AS value")
    with rows_moved(warehouse.spark) as metrics:
        warehouse.commit({"numbers": Upsert(updates_df, ["id"])})
    assert metrics.shuffled < 3000
    assert collect_sorted_rows(warehouse["numbers"]) == [
        (i, int(i % 100 == 0)) for i in range(20_000)
    ]


def test_function_calls_in_one_statement_reuse_receipt_line_shuffles(
    spark, warehouse_of
):
    session = spark.newSession()
    tables = make_retail_tables([MAY] * 100, customers=50)
    for key, value in FORCE_SHUFFLE_CONF.items():
        session.conf.set(key, value)
    tables["receipt_lines"] *= 100
    warehouse = warehouse_of(**tables)
    warehouse.commit({})
    register_functions(Warehouse(session, warehouse.folder.path), JUNE)
    calls = "groups_view()", "reward_candidates()", "group_margin_last_n(5)"
    query = " UNION ALL ".join(
        f"SELECT customer_id, group_margin FROM {call}" for call in calls
    )
    with rows_moved(spark) as metrics:
        margins = collect_sorted_rows(session.sql(query))
    assert margins == [
        (customer, margin) for customer in range(50) for margin in (300, 600, 600)
    ]
    # Each receipt line is shuffled four times: by product, purchase, price and customer key.
    assert metrics.shuffled < 5 * len(tables["receipt_lines"])


RECEIPTS = "transaction_id"
SHELVES = "transaction_store_id, sku_id, lane"
CARD_SHUFFLE_KEYS = "customer_card_id, lane"
# Shuffle keys before and after the timeline stage, whose output each query joins, ranks or aggregates.
OTHER_SHUFFLE_KEYS = {
    "offer_cross_sell": {RECEIPTS, SHELVES, "transaction_id, group_id"},
    "groups_view": {CARD_SHUFFLE_KEYS, RECEIPTS, SHELVES},
    "reward_candidates": {CARD_SHUFFLE_KEYS, RECEIPTS, SHELVES, "customer_id"},
    "groups_view_spec": {CARD_SHUFFLE_KEYS, RECEIPTS, SHELVES},
    "offer_average_check_by_period": {CARD_SHUFFLE_KEYS, RECEIPTS, SHELVES},
    "offer_scenarios": {CARD_SHUFFLE_KEYS, RECEIPTS, SHELVES, "customer_id"},
    "offer_visit_frequency": {CARD_SHUFFLE_KEYS, RECEIPTS, SHELVES},
}


def test_skewed_timeline_slices_are_balanced_across_tasks(
    warehouse_of, configure, written_plans
):
    configure({TASK_BYTES_SETTING: "8000"})
    tables = make_retail_tables(
        [MAY + timedelta(minutes=i) for i in range(40_000)], customers=40_000
    )
    tables["cards"][::10] = [(card, 0) for card in range(0, 40_000, 10)]
    analysis = RetailAnalysis(warehouse_of(**tables), JUNE, shared=True)
    file_names = analysis.timelines.select(F.input_file_name().alias("file"))
    counts = [
        count for _, count in collect_sorted_rows(file_names.groupBy("file").count())
    ]
    assert sum(counts) == 40_000 and max(counts) < 1.4 * sum(counts) / len(counts)
    assert analysis.facts.where("customer_id = 0").first()["purchases"] == 4000
    assert re.search(
        r"group_id#\w+, slice#\w+, \d+\), REPARTITION_BY_NUM", written_plans[-1]
    )


def assert_balanced_partitions(df, num_partitions):
    counts = [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        len(counts) == num_partitions and max(counts) < 4 * sum(counts) / num_partitions
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partitioned_lookup_balances_hot_and_null_keys_and_matches_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(30_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(-1, 20_001).selectExpr(
        "nullif(id, -1) % 20000 AS key", "id AS value"
    )
    joined = partitioned_lookup(
        skewed_df, lookup_df, ["key"], 40, how, (skewed_df, "id")
    )
    assert_balanced_partitions(joined, 40)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_aggregate_and_lookup_splits_hot_key_and_matches_join_totals(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(30_000).selectExpr(
        key_expr, "nullif(id % 2, 0) AS side", "id"
    )
    lookup_df = spark.range(-1, 20_001).selectExpr(
        "nullif(id, -1) % 20000 AS key", "id AS value"
    )

    def sum_ids(df, *keys):
        return df.groupBy("key", *keys).agg(F.sum("id").alias("id"))

    partial_sums = aggregate_and_lookup(
        skewed_df, lookup_df, ["key", "side"], sum_ids, 40, "id"
    )
    with rows_moved(spark) as metrics:
        assert_balanced_partitions(partial_sums, 40)
    assert metrics.most_in_a_task() < 5000
    assert_results_equal(
        sum_ids(partial_sums, "value", "side"),
        sum_ids(skewed_df.join(lookup_df, "key"), "value", "side"),
    )


def test_partitioned_lookup_avoids_shuffle_for_small_lookup_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    with rows_moved(spark) as metrics:
        joined = collect_sorted_rows(
            partitioned_lookup(spark.range(5000), spark.range(2), ["id"], 40)
        )
    assert (joined, metrics.shuffled) == ([(0,), (1,)], 0)


def test_card_holder_join_spreads_hot_card_across_partitions(spark):
    cards = spark.range(30_000).selectExpr(
        "id AS customer_card_id", "id + 1 AS customer_id"
    )
    card_expr = "if(id % 3 = 0, 0, id) AS customer_card_id"
    purchases = spark.range(30_000).selectExpr(card_expr, "id AS transaction_id")
    joined = join_card_holders(cards, purchases, 40)
    assert_balanced_partitions(joined, 40)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        purchases.selectExpr("*", "customer_card_id + 1")
    )


def test_visit_frequency_offers_spread_reward_join_across_tasks(spark, configure):
    configure({TASK_BYTES_SETTING: "200"})
    customers = spark.range(20_000).toDF("customer_id")
    activity_values = {
        "first_purchase": MAY,
        "last_purchase": JUNE,
        "transaction_count": 62,
    }
    reward_values = {"group_id": 7, "group_name": "Tea", "offer_discount_depth": 5}
    activity, reward = (
        materialize(
            customers.withColumns(
                {name: F.lit(value) for name, value in columns.items()}
            )
        )
        for columns in (activity_values, reward_values)
    )
    end = JUNE + timedelta(days=10)
    with rows_moved(spark) as metrics:
        offers = collect_sorted_rows(
            build_visit_frequency_offers(activity, reward, Campaign(JUNE, end))
        )
    assert offers == [
        (customer, JUNE, end, 21, 7, "Tea", 5) for customer in range(20_000)
    ]
    assert metrics.most_in_a_task() < 3000


def test_skewed_timeline_split_points_are_computed_across_tasks(
    warehouse_of, configure, monkeypatch
):
    configure({TASK_BYTES_SETTING: "600"})
    partition_sizes = []

    def spy_even_cuts(df, *args):
        partition_sizes.extend(
            count
            for _, count in collect_sorted_rows(
                df.groupBy(F.spark_partition_id()).count()
            )
        )
        return even_cuts(df, *args)

    monkeypatch.setattr("tillmark.operators.retail.facts.even_cuts", spy_even_cuts)
    hot_customers = RetailAnalysis(
        warehouse_of(**make_retail_tables([MAY] * 5000)), JUNE, Reading.SPEC
    ).busy
    assert (hot_customers.ids, len(hot_customers.cuts), sum(partition_sizes)) == (
        [0],
        1,
        5000,
    )
    assert max(partition_sizes) < 5000 / 3


def test_settle_offers_does_not_shuffle_pre_campaign_receipt_lines(spark, warehouse_of):
    warehouse = warehouse_of(**make_retail_tables([JUNE] + [MAY] * 5000))
    offers = spark.createDataFrame(
        [(0, "cross_sell", 0, 0, None, None, 50)],
        "customer_id long, offer_kind string, group_id long, sku_id long,"
        " required_check_measure decimal(18,2), required_transactions_count long,"
        " offer_discount_depth long",
    )
    with rows_moved(spark) as metrics:
        settled = settle_offers(
            warehouse, offers, Campaign(JUNE, JUNE + timedelta(days=1))
        )
    assert collect_sorted_rows(settled) == [(0, "cross_sell", 0, 50, 1, 0, 6, 3)]
    assert metrics.shuffled < 500
