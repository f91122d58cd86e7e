"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from bisect import bisect_right
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    assert_results_equal,
    assert_scalable_plan,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tillmark.operators.retail.baskets import compute_daily_store_sales
from tillmark.operators.skew import even_cuts, lookup, with_bucket_index
from tillmark.plans.school import SchoolReports, run_reports
from tillmark.queries import retail, school
from tillmark.queries.standard import TODAY
from tillmark.queries.statements import statement

NUM_ROWS = 60_000


def get_max_task_share(df):
    return df.groupBy("task").count().agg(F.max("count")).first()[0] / NUM_ROWS


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    numbers_df = spark.range(10)
    ranked_df = numbers_df.select(F.rank().over(Window.orderBy(-F.col("id"))))
    for unscalable_df in (numbers_df.crossJoin(numbers_df), ranked_df):
        with pytest.raises(AssertionError):
            assert_scalable_plan(unscalable_df)


def test_lookup_splits_hot_key_but_plain_join_does_not(spark, configure, spread_out):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    facts_df = spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS h"
    )
    max_by_key_df = facts_df.groupBy("key").agg(F.max("h").alias("highest"))

    def select_partition_ids(joined_df):
        return joined_df.where("h <= highest").select(
            F.spark_partition_id().alias("task")
        )

    assert (
        get_max_task_share(select_partition_ids(facts_df.join(max_by_key_df, "key")))
        > 1 / 3
    )
    assert (
        get_max_task_share(
            select_partition_ids(lookup(facts_df, max_by_key_df, ["key"]))
        )
        < 0.1
    )


def test_bucket_boundaries_balance_skewed_values(spark):
    skewed_df = spark.range(NUM_ROWS).selectExpr("id * id * id AS value")
    boundaries = even_cuts(skewed_df, F.col("value"), NUM_ROWS)
    bucketed_df = with_bucket_index(skewed_df, "value", boundaries, "task")
    assert get_max_task_share(bucketed_df) < 1.5 / len(boundaries)
    assert all(
        bucket == bisect_right(boundaries, value)
        for value, bucket in collect_sorted_rows(bucketed_df)
    )


def test_recent_purchases_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(retail.customer_primary_store(spark, sample_dir))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("query", [retail.groups_view, retail.offer_cross_sell])
def test_receipt_lines_are_scanned_once_and_aggregated_without_extra_shuffle(
    spark, sample_dir, written_plans, spread_out, query
):
    query(spark, sample_dir)
    plans = "".join(written_plans)
    assert plans.count("/receipt_lines.parquet") == 1
    assert not re.search(r"hashpartitioning\(customer_id#\w+, transaction_id", plans)


def test_offer_run_scans_receipt_lines_once(spark, awkward_dir, written_plans):
    retail.retail_offer_run(spark, awkward_dir)
    assert "".join(written_plans).count("/receipt_lines.parquet") == 1


def test_report_run_computes_xp_and_ledger_once(
    awkward_warehouse, awkward_dir, written_plans
):
    report_names = "total_xp", "max_xp_peer", "points_signed", "points_balance"
    run_reports(awkward_warehouse, TODAY, dict.fromkeys(report_names, {}))
    plans = "".join(written_plans)
    assert (
        plans.count("/check_events.parquet") == plans.count("/peer_links.parquet") == 1
    )
    for name in report_names:
        assert_results_equal(
            awkward_warehouse[name], run_sql(awkward_dir, statement(name))
        )


def test_single_day_report_prunes_date_partitions(spark, warehouse_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = warehouse_of(
        time_tracking=[(day, "ann", date(2023, 3, day), 0, 1) for day in (1, 2)]
    )
    warehouse.publish("time_tracking", warehouse["time_tracking"])
    report_df = SchoolReports(warehouse, date(2023, 3, 2)).stayed_all_day()
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2023-03-02", get_physical_plan(report_df)
    )
    assert collect_sorted_rows(report_df) == [("ann", 1)]


def test_scans_push_down_date_filters_and_prune_columns(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(school.stayed_all_day(spark, sample_dir))
    assert "EqualTo(visit_date,2023-03-11)" in plan
    assert "ReadSchema: struct<peer:string,visit_date:date,direction:int>" in plan
    plan = get_physical_plan(retail.periods_view_spec(spark, sample_dir))
    assert "LessThanOrEqual(transaction_datetime,2022-08-31T12:00)" in plan
    assert "sku_summ_paid" not in plan
