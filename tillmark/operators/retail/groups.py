"""Metrics per customer and product group: frequency, affinity, churn, discounts and margin."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import COST_TOTAL_TYPE, Ratio, margin, to_wide_integer
from tillmark.functions.times import (
    MICROS_PER_DAY,
    from_epoch_micros,
    micros_between,
    timestamp,
)
from tillmark.operators.retail.customers import micros_to_days, latest_first_order
from tillmark.operators.retail.facts import PAIR_KEY, filter_reported_pairs
from tillmark.operators.retail.history import is_in_history
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.reading import Reading


def get_purchased_groups(purchases: DataFrame, grouped_lines: DataFrame) -> DataFrame:
    """Count the distinct products ever bought per customer and group, including unpriced ones."""
    return (
        lookup(grouped_lines, purchases, ["transaction_id"])
        .groupBy(*PAIR_KEY)
        .agg(F.count_distinct("sku_id").alias("sku_count"))
    )


def _cycle_duration(span: Column) -> Column:
    """Return the time from a group's first purchase to one day after its last."""
    return span + MICROS_PER_DAY


def periods(
    sales: DataFrame, as_of: datetime, reading: Reading = Reading.CODE
) -> DataFrame:
    """Compute each pair's first and last purchase, count, days per purchase and minimum discount.

    ``CODE`` excludes groups that the customer never bought at a discount; ``SPEC`` keeps them,
    with a minimum discount of 0.
    """
    first_purchase = F.min("transaction_datetime")
    last_purchase = F.max("transaction_datetime")
    interval = Ratio(
        _cycle_duration(micros_between(first_purchase, last_purchase)), F.count("*")
    )
    has_discount = F.bool_or("discounted")
    min_discount = F.when(has_discount, F.min("min_discount").cast("double")).otherwise(
        0.0
    )
    pairs = (
        sales.where(is_in_history(as_of))
        .dropna(subset="group_id")
        .groupBy(*PAIR_KEY)
        .agg(
            first_purchase.alias("first_group_purchase_date"),
            last_purchase.alias("last_group_purchase_date"),
            F.count("*").alias("group_purchase"),
            micros_to_days(interval).alias("group_frequency"),
            min_discount.alias("group_min_discount"),
            has_discount.alias("discounted"),
        )
    )
    return filter_reported_pairs(pairs, reading)


def compute_periods_from_facts(facts: DataFrame) -> DataFrame:
    """Compute ``periods`` from group facts instead of sales, under either reading."""
    min_discount = F.when(F.col("discounts") > 0, F.col("min_discount").cast("double"))
    return facts.select(
        *PAIR_KEY,
        from_epoch_micros(F.col("first_at")).alias("first_group_purchase_date"),
        from_epoch_micros(F.col("last_at")).alias("last_group_purchase_date"),
        F.col("purchases").alias("group_purchase"),
        micros_to_days(purchase_interval()).alias("group_frequency"),
        min_discount.otherwise(0.0).alias("group_min_discount"),
    )


def purchase_interval() -> Ratio:
    """Return the group's mean purchase interval in microseconds."""
    return Ratio(_cycle_duration(F.col("span")), F.col("purchases"))


def affinity() -> Ratio:
    """Return the group's share of the customer's purchases between its first and last purchase.

    ``CODE`` counts the customer's purchases in history rows, ``SPEC`` in whole transactions.
    """
    return Ratio(F.col("purchases"), F.col("weight_in_span"))


def churn() -> Ratio:
    """Return the time since the group's last purchase divided by its mean purchase interval."""
    return Ratio.of(F.col("idle")).over(purchase_interval())


def stability() -> Ratio:
    """Return the mean relative deviation of the gaps between purchases from the mean interval.

    With ``n`` purchases in a cycle ``C`` this is ``sum(|n * gap - C|) / (C * (n - 1))``. A sum of
    absolute values is twice its positive terms minus all terms, and both derive from aggregates.
    """
    purchases = to_wide_integer(F.col("purchases"))
    cycle = to_wide_integer(_cycle_duration(F.col("span")))
    all_cycles = cycle * (purchases - 1)
    positive_terms = purchases * F.col("long_gap_time") - cycle * F.col("long_gaps")
    all_terms = purchases * F.col("span") - all_cycles
    return Ratio(positive_terms * 2 - all_terms, all_cycles)


def discount_share() -> Ratio:
    """Return the number of discounts per purchase of the group.

    ``CODE`` counts discounted receipt lines of any date, priced or not, and so can exceed 1.
    ``SPEC`` counts the discounted purchases in the history.
    """
    return Ratio(F.col("discounts"), F.col("purchases"))


def mean_margin() -> Ratio:
    """Return the mean margin of the purchases whose cost and payment are both non-null."""
    return Ratio.mean(F.col("net"), F.col("net_rows"), places=12)


def affinity_order() -> list[Column]:
    """Return sort columns for descending affinity, breaking ties by the lower group id."""
    return [affinity().sort_key().desc(), F.col("group_id")]


def compute_group_indexes(facts: DataFrame) -> DataFrame:
    """Derive the reporting indexes and the all-history margin from group facts.

    ``group_average_discount`` is the fraction of the gross value that was paid: in discounted
    purchases under ``CODE``, in all purchases under ``SPEC``.
    """
    paid_fraction = F.try_divide(
        F.col("compared_paid").cast("double"), F.col("compared_gross").cast("double")
    )
    return facts.select(
        *PAIR_KEY,
        F.col("purchases").alias("group_purchase"),
        micros_to_days(purchase_interval()).alias("group_frequency"),
        affinity().value().alias("group_affinity_index"),
        churn().value().alias("group_churn_rate"),
        stability().value().alias("group_stability_index"),
        discount_share().value().alias("group_discount_share"),
        F.col("min_discount").cast("double").alias("group_minimum_discount"),
        paid_fraction.alias("group_average_discount"),
        margin(F.col("paid"), F.col("cost")).alias("group_margin"),
    )


def groups_view(facts: DataFrame, reading: Reading = Reading.CODE) -> DataFrame:
    """Return the group indexes; only ``SPEC`` keeps the columns shared with the periods view."""
    redundant_columns = (
        ("group_purchase", "group_frequency") if reading == Reading.CODE else ()
    )
    return compute_group_indexes(facts).drop(*redundant_columns)


@dataclass(frozen=True)
class MarginMethod:
    """Selects the purchases included in a group's margin.

    ``period`` means the last ``days`` before the analysis date and ``transaction`` the customer's
    last ``purchases``. Any other name means all history.
    """

    name: str = "all"
    days: int = 200
    purchases: int = 100

    def __post_init__(self):
        if self.days < 0 or self.purchases < 1:
            raise ValueError(
                "a margin needs zero or more days and at least one purchase"
            )


ALL_HISTORY = MarginMethod()


def _conditional_margin(condition: Column) -> Column:
    paid, cost = (
        F.when(condition, F.col(name)) for name in ("group_summ_paid", "group_cost")
    )
    return margin(F.sum(paid), F.sum(cost))


def compute_margin_in_period(
    sales: DataFrame, as_of: datetime, days: int, reading: Reading = Reading.CODE
) -> DataFrame:
    """Compute each pair's margin in the last ``days``, bounds inclusive; null without purchases.

    ``sales`` may be at line or purchase grain, since the amounts are only summed.
    """
    is_recent = F.col("transaction_datetime") >= timestamp(as_of - timedelta(days=days))
    pairs = (
        sales.where(is_in_history(as_of))
        .dropna(subset="group_id")
        .groupBy(*PAIR_KEY)
        .agg(
            _conditional_margin(is_recent).alias("group_margin"),
            F.bool_or("discounted").alias("discounted"),
        )
    )
    return filter_reported_pairs(pairs, reading)


def compute_margin_in_last_purchases(
    sales: DataFrame, as_of: datetime, num_purchases: int
) -> DataFrame:
    """Compute the margin of each group in a customer's last ``num_purchases`` purchases.

    ``group_margin`` counts history rows, so a purchase of three groups counts three times toward
    the limit; ``group_margin_spec`` counts whole transactions.
    """
    recent_sales = top_n_per_group(
        sales.where(is_in_history(as_of)),
        ["customer_id"],
        latest_first_order(),
        num_purchases,
        F.dense_rank,
    )
    recency_window = Window.partitionBy("customer_id").orderBy(
        *latest_first_order(), F.asc_nulls_last("group_id")
    )
    return (
        recent_sales.withColumn("row_place", F.row_number().over(recency_window))
        .groupBy(*PAIR_KEY)
        .agg(
            _conditional_margin(F.col("row_place") <= num_purchases).alias(
                "group_margin"
            ),
            _conditional_margin(F.lit(True)).alias("group_margin_spec"),
        )
    )


def build_customer_summaries(
    profiles: DataFrame,
    history: DataFrame,
    periods_view: DataFrame,
    groups_view: DataFrame,
) -> DataFrame:
    """Summarise the four views in one row per customer, including the highest-affinity group."""
    affinity_index = F.col("group_affinity_index")
    top_group = F.min(F.struct(F.isnull(affinity_index), -affinity_index, "group_id"))[
        "group_id"
    ]
    margins = groups_view.groupBy("customer_id").agg(
        F.sum("group_margin").cast(COST_TOTAL_TYPE).alias("margin"),
        top_group.alias("top_group_id"),
    )
    summaries = profiles.select(
        "customer_id",
        "customer_average_check",
        "customer_segment",
        "customer_primary_store",
    )
    for name, view in {"history_rows": history, "group_count": periods_view}.items():
        counts = view.groupBy("customer_id").agg(F.count("*").alias(name))
        summaries = summaries.join(counts, "customer_id", "left").fillna({name: 0})
    return summaries.join(margins, "customer_id", "left")
