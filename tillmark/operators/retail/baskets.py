"""Transaction-level analytics: basket gaps and daily store sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import MONEY_TOTAL_TYPE
from tillmark.functions.times import to_epoch_micros
from tillmark.operators.intervals import join_intervals
from tillmark.operators.retail.facts import PAIR_KEY
from tillmark.operators.retail.groups import affinity_order
from tillmark.operators.sizing import repartition_by_keys, estimate_task_count
from tillmark.scratch import materialize


def basket_gaps(history: DataFrame, facts: DataFrame) -> DataFrame:
    """For each purchase, count the customer's active product groups and those not in the basket.

    A group is active from the customer's first purchase of it to the last, inclusive. Also returns
    the missed group with the highest affinity, breaking ties by lowest id.
    """
    purchase_time = to_epoch_micros(F.col("transaction_datetime")).alias("at")
    baskets = materialize(
        repartition_by_keys(history, ["transaction_id"], estimate_task_count(history))
        .groupBy("transaction_id", "customer_id", purchase_time)
        .agg(F.collect_set("group_id").alias("basket"))
    )
    affinity_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*affinity_order())
    )
    active_periods = facts.select(
        *PAIR_KEY, "first_at", "last_at", affinity_rank.alias("place")
    )
    is_missed = ~F.array_contains("basket", F.col("group_id"))
    return (
        join_intervals(
            baskets, active_periods, "customer_id", "at", "first_at", "last_at", "left"
        )
        .groupBy("transaction_id", "customer_id")
        .agg(
            F.count("group_id").alias("active_groups"),
            F.count_if(is_missed).alias("missed_groups"),
            F.min_by("group_id", F.when(is_missed, F.col("place"))).alias(
                "top_missed_group_id"
            ),
        )
    )


def compute_daily_store_sales(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate purchases, discounted purchases, lines and gross and paid amounts by store and day.

    Purchases without a card are included, and a null store or day forms its own group. If the
    inputs are co-bucketed, only the totals per store and day are shuffled.
    """
    receipts = lines.groupBy("transaction_id").agg(
        F.count("*").alias("lines"),
        F.bool_or(F.col("sku_discount") > 0).alias("discounted"),
        F.sum("sku_summ").alias("gross"),
        F.sum("sku_summ_paid").alias("paid"),
    )
    sales_date = F.col("transaction_datetime").cast("date").alias("sales_date")
    return (
        transactions.join(receipts, "transaction_id", "left")
        .groupBy("transaction_store_id", sales_date)
        .agg(
            F.count("*").alias("purchases"),
            F.count_if("discounted").alias("discounted_purchases"),
            F.zeroifnull(F.sum("lines")).alias("receipt_lines"),
            F.sum("gross").cast(MONEY_TOTAL_TYPE).alias("gross_summ"),
            F.sum("paid").cast(MONEY_TOTAL_TYPE).alias("paid_summ"),
        )
    )
