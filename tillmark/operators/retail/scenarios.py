"""What-if analysis for campaigns: compare rewards across different reward limits."""

from dataclasses import astuple
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.exact import LIMIT_TYPE, Ratio
from tillmark.operators.retail.offers import RewardLimits, build_reward_options
from tillmark.operators.sizing import (
    SINGLE_SORT_WEIGHT,
    repartition_by_keys,
    estimate_task_count,
)
from tillmark.operators.skew import lookup, get_shuffle_partitions
from tillmark.scratch import materialize, materialize_with_metric

LIMIT_COLUMNS = ("churn_limit", "share_limit", "margin_share")

# Approximate number of scenarios per block in the cross join with customers.
_BLOCK_SCENARIOS = 256


def _first_eligible_option(
    churn_limit: Column, share_limit: Column, margin_share: Column
) -> Column:
    """Return the first of a customer's ``options`` that satisfies the limits."""

    def is_eligible(option: Column) -> Column:
        meets_churn_and_share = (option["churn"] <= churn_limit) & (
            option["discount_share"] < share_limit
        )
        return meets_churn_and_share & (option["step"] < margin_share)

    return F.get(F.filter("options", is_eligible), 0)


def _collect_customer_options(facts: DataFrame, baseline: RewardLimits) -> DataFrame:
    """Collect each customer's reward ``options`` in priority order, at most one per group.

    The ``usual`` column holds the group selected under ``baseline``.
    """
    mean_gross = Ratio.mean(F.col("gross"), F.col("gross_rows")).value()
    cost = (F.col("offer_discount_depth") * mean_gross / 100).alias("cost")
    option = F.struct(
        "min_discount",
        "group_id",
        "churn",
        "discount_share",
        "step",
        "offer_discount_depth",
        cost,
    )
    baseline_option = _first_eligible_option(
        *(F.lit(float(limit)).cast(LIMIT_TYPE) for limit in astuple(baseline))
    )
    return (
        repartition_by_keys(
            build_reward_options(facts),
            ["customer_id"],
            estimate_task_count(facts, SINGLE_SORT_WEIGHT),
        )
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(option)).alias("options"))
        .withColumn("usual", baseline_option["group_id"])
    )


def _cross_join_scenarios(customers: DataFrame, limits: DataFrame) -> DataFrame:
    """Cross-join ``customers`` with ``limits`` without shuffling the Cartesian product.

    Scenarios are collected into blocks, and each block is replicated to every customer hash bucket
    (``lane``). After an equi-join on block and bucket, a lateral join explodes each block.
    """
    limits, num_scenarios = materialize_with_metric(limits, F.count("*"))
    num_blocks = max(ceil(num_scenarios / _BLOCK_SCENARIOS), 1)
    num_buckets = get_shuffle_partitions(customers)
    scenario_blocks = materialize(
        limits.groupBy(
            F.pmod(F.xxhash64(*LIMIT_COLUMNS), F.lit(num_blocks)).alias("block")
        )
        .agg(F.collect_list(F.struct(*LIMIT_COLUMNS)).alias("scenarios"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
    )
    bucketed_customers = customers.select(
        "*",
        F.pmod(F.xxhash64("customer_id"), F.lit(num_buckets)).alias("lane"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
    )
    exploded_scenarios = customers.sparkSession.tvf.inline(F.col("scenarios").outer())
    return lookup(bucketed_customers, scenario_blocks, ["block", "lane"]).lateralJoin(
        exploded_scenarios
    )


def compare_scenarios(
    facts: DataFrame, scenarios: DataFrame, baseline: RewardLimits
) -> DataFrame:
    """Add the rewarded customer count, mean discount depth and cost to each scenario.

    A scenario's three ``LIMIT_COLUMNS`` are the limits of ``offers.rewards``, applied to six decimal
    places; a null limit yields no rewards. The cost is each reward's depth applied to the customer's
    mean gross spend on the group. ``changed_customers`` counts those whose reward group differs from
    ``baseline``, including those who gain or lose a reward. All scenarios are evaluated in a single
    pass over the customers.
    """
    cast_limits = [F.col(name).cast(LIMIT_TYPE).alias(name) for name in LIMIT_COLUMNS]
    limits = scenarios.select(*cast_limits).distinct()
    totals = (
        _cross_join_scenarios(_collect_customer_options(facts, baseline), limits)
        .withColumn("chosen", _first_eligible_option(*map(F.col, LIMIT_COLUMNS)))
        .groupBy(*LIMIT_COLUMNS)
        .agg(
            F.count("chosen").alias("rewarded_customers"),
            F.avg("chosen.offer_discount_depth").alias("mean_depth"),
            F.sum("chosen.cost").alias("discount_cost"),
            F.expr("count_if(NOT chosen.group_id <=> usual) AS changed_customers"),
        )
        .withColumn("_limits", F.struct(*LIMIT_COLUMNS))
        .drop(*LIMIT_COLUMNS)
    )
    return (
        scenarios.join(totals, F.struct(*cast_limits) == F.col("_limits"), "left")
        .drop("_limits")
        .fillna(0, ["rewarded_customers", "discount_cost", "changed_customers"])
    )
