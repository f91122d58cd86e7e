"""Personalized offers: a target for the customer to reach, and a discount as the reward."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import (
    DISCOUNT_STEP,
    Number,
    Ratio,
    to_fraction,
    round_discount_down,
    round_discount_up,
)
from tillmark.functions.times import duration_to_micros, timestamp
from tillmark.operators.retail import groups
from tillmark.operators.retail.customers import (
    average_check,
    aggregate_customer_activity,
    last_purchases,
    is_purchased_as_of,
    visit_interval,
)
from tillmark.operators.retail.facts import PAIR_KEY
from tillmark.operators.retail.products import get_group_names
from tillmark.operators.sizing import (
    SINGLE_SORT_WEIGHT,
    repartition_by_keys,
    repartition_if_large,
    estimate_task_count,
)
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.operators.stacking import union_by_name
from tillmark.reading import Reading

# A smaller discount would display as 0% and cannot be used as the basis for a reward.
_MIN_DISCOUNT = Decimal("0.005")

_REWARD_COLUMNS = ("group_id", "group_name", "offer_discount_depth")


def _require_non_negative(*numbers: Number) -> None:
    if any(to_fraction(number) < 0 for number in numbers):
        raise ValueError(f"offer parameters cannot be negative: {numbers}")


@dataclass(frozen=True)
class RewardLimits:
    """Thresholds a product group must meet to qualify as a reward. Shares are percentages."""

    max_churn: Number = 3
    max_discount_share: Number = 70
    margin_share: Number = 30

    def __post_init__(self):
        _require_non_negative(*astuple(self))


@dataclass(frozen=True)
class CrossSellLimits:
    """Maximum cross-sell groups per customer and eligibility thresholds. Shares are percentages."""

    groups: int = 5
    max_churn: Number = 3
    max_stability: Number = 0.5
    max_sku_share: Number = 100
    margin_share: Number = 30

    def __post_init__(self):
        _require_non_negative(*astuple(self))
        if self.groups < 1:
            raise ValueError("cross-selling needs at least one group per customer")


@dataclass(frozen=True)
class CheckTarget:
    """A target purchase value: the customer's average times ``coefficient``.

    Method ``period`` averages from ``first_day`` to ``last_day``, and method ``count`` over the
    customer's last ``count`` purchases.
    """

    method: str = "count"
    coefficient: Number = 1.15
    count: int = 100
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self):
        _require_non_negative(self.coefficient)
        if self.method not in ("period", "count"):
            raise ValueError(
                f"unknown method {self.method!r}; expected 'period' or 'count'"
            )
        if self.count < 1:
            raise ValueError("an average needs at least one purchase")
        if self.method == "period" and not (self.first_day and self.last_day):
            raise ValueError("method 'period' needs a first and a last day")
        if self.method == "period" and self.first_day > self.last_day:
            raise ValueError("the period starts after its end")

    def required(self) -> Ratio:
        """Return the target purchase value for a row of ``target_totals``."""
        return average_check().times(self.coefficient)


@dataclass(frozen=True)
class Campaign:
    """A visit campaign's time range and the number of additional visits it requires."""

    start: datetime
    end: datetime
    added_visits: int = 1

    def __post_init__(self):
        _require_non_negative(self.added_visits)
        if self.start > self.end:
            raise ValueError("the campaign starts after its end")


def get_latest_transaction_day(transactions: DataFrame) -> Column:
    """Return the latest transaction timestamp, truncated to midnight, as a scalar subquery."""
    day = F.max("transaction_datetime").cast("date")
    return transactions.agg(day.cast("timestamp_ntz")).scalar()


def target_totals(
    cards: DataFrame,
    transactions: DataFrame,
    target: CheckTarget,
    as_of: datetime,
    reading: Reading = Reading.CODE,
) -> DataFrame:
    """Aggregate the purchases selected by ``target`` into per-customer totals.

    ``CODE`` ignores the analysis date. It ends a period at the start of its last day or the latest
    transaction day, whichever is earlier, and includes all purchases tied at the count cutoff.
    ``SPEC`` stops at the analysis date, includes the whole last day and never exceeds the count.
    """
    purchased_at = F.col("transaction_datetime")
    purchases = transactions.where(
        purchased_at.isNotNull()
        if reading == Reading.CODE
        else is_purchased_as_of(as_of)
    )
    if target.method == "count":
        recent = last_purchases(
            cards, purchases, target.count, with_ties=reading == Reading.CODE
        )
        return recent.groupBy("customer_id").agg(
            F.count("transaction_summ").alias("amount_count"),
            F.sum("transaction_summ").alias("amount_total"),
        )
    if reading == Reading.CODE:
        end_filter = (purchased_at <= timestamp(target.last_day)) & (
            purchased_at <= get_latest_transaction_day(purchases)
        )
    else:
        end_filter = purchased_at < timestamp(target.last_day + timedelta(days=1))
    in_period = purchases.where(
        (purchased_at >= timestamp(target.first_day)) & end_filter
    )
    return aggregate_customer_activity(cards, in_period)


def reward_candidates(facts: DataFrame) -> DataFrame:
    """Dense-rank each customer's groups by affinity and include the mean margin per purchase."""
    affinity_window = Window.partitionBy("customer_id").orderBy(
        groups.affinity().sort_key().desc()
    )
    return repartition_by_keys(
        facts, ["customer_id"], estimate_task_count(facts, SINGLE_SORT_WEIGHT)
    ).select(
        *PAIR_KEY,
        groups.affinity().value().alias("group_affinity_index"),
        groups.churn().value().alias("group_churn_rate"),
        groups.discount_share().value().alias("group_discount_share"),
        F.col("min_discount").cast("double").alias("group_minimum_discount"),
        groups.mean_margin().value().alias("group_margin"),
        F.dense_rank().over(affinity_window).alias("affinity_rank"),
    )


def build_reward_options(facts: DataFrame) -> DataFrame:
    """Return candidate ``CODE`` reward groups with the metrics to compare against the limits.

    For limits with up to six decimal places, a group is eligible if ``churn <= max_churn``,
    ``discount_share < max_discount_share`` and ``step < margin_share``.
    """
    discount = F.col("min_discount")
    depth = F.greatest(round_discount_down(discount), F.lit(DISCOUNT_STEP))
    return facts.where((F.col("net") > 0) & (discount >= _MIN_DISCOUNT)).withColumns(
        {
            "churn": groups.churn().rounded_up(),
            "discount_share": groups.discount_share().times(100).rounded_down(),
            "step": round_discount_down(discount),
            "offer_discount_depth": depth.try_cast("long"),
        }
    )


def rewards(
    facts: DataFrame,
    products: DataFrame,
    limits: RewardLimits,
    reading: Reading = Reading.CODE,
) -> DataFrame:
    """Select the reward group and discount for each customer with an eligible group.

    Groups must meet the churn and discount share limits. ``CODE`` then selects the profitable
    group with the lowest historical discount, rounded down to a step. ``SPEC`` selects the
    highest-affinity group whose rounded-up discount is below the allowed share of its mean margin.
    """
    discount = F.col("min_discount")
    if reading == Reading.CODE:
        is_affordable = (
            (F.col("net") > 0)
            & (discount >= _MIN_DISCOUNT)
            & Ratio.of(round_discount_down(discount)).below(limits.margin_share)
        )
        depth = F.greatest(round_discount_down(discount), F.lit(DISCOUNT_STEP))
        order = [discount, "group_id"]
    else:
        depth = round_discount_up(discount)
        order = groups.affinity_order()
        is_affordable = (
            groups.mean_margin()
            .times(to_fraction(limits.margin_share) / 100)
            .above(depth)
        )
    eligible = facts.where(
        groups.churn().at_most(limits.max_churn)
        & groups.discount_share().below(to_fraction(limits.max_discount_share) / 100)
        & is_affordable
    )
    partitioned = repartition_if_large(
        eligible, ["customer_id"], estimate_task_count(facts, SINGLE_SORT_WEIGHT)
    )
    top_groups = top_n_per_group(partitioned, ["customer_id"], order, 1).select(
        *PAIR_KEY, depth.cast("long").alias("offer_discount_depth")
    )
    with_group_names = lookup(
        top_groups, get_group_names(products), ["group_id"], "left"
    )
    return with_group_names.select("customer_id", *_REWARD_COLUMNS)


def _join_reward(totals: DataFrame, reward: DataFrame) -> DataFrame:
    """Inner-join ``totals`` with ``reward`` on ``customer_id``."""
    join_keys = ["customer_id"]
    num_tasks = max(
        estimate_task_count(df, SINGLE_SORT_WEIGHT) for df in (totals, reward)
    )
    return repartition_if_large(totals, join_keys, num_tasks).join(
        repartition_if_large(reward, join_keys, num_tasks), join_keys
    )


def average_check_offers(
    totals: DataFrame, reward: DataFrame, target: CheckTarget
) -> DataFrame:
    """Build offers with a target purchase value, rounded once to two decimal places."""
    required_amount = target.required().times(100).rounded() * F.lit(Decimal("0.01"))
    return _join_reward(totals, reward).select(
        "customer_id",
        required_amount.cast("decimal(18,2)").alias("required_check_measure"),
        *_REWARD_COLUMNS,
    )


def build_visit_frequency_offers(
    activity: DataFrame, reward: DataFrame, campaign: Campaign
) -> DataFrame:
    """Build offers that reward more campaign visits than the customer's frequency predicts.

    The target is null for a customer whose purchases all have the same timestamp.
    """
    duration = Ratio.of(duration_to_micros(campaign.end - campaign.start))
    required_visits = duration.over(visit_interval()).rounded() + campaign.added_visits
    return _join_reward(activity, reward).select(
        "customer_id",
        timestamp(campaign.start).alias("start_date"),
        timestamp(campaign.end).alias("end_date"),
        required_visits.alias("required_transactions_count"),
        *_REWARD_COLUMNS,
    )


def cross_sell_groups(
    facts: DataFrame, activity: DataFrame, limits: CrossSellLimits
) -> DataFrame:
    """Return each customer's primary store and top groups within the churn and stability limits."""
    eligible = facts.where(
        groups.churn().at_most(limits.max_churn)
        & groups.stability().below(limits.max_stability)
    )
    return (
        top_n_per_group(
            eligible, ["customer_id"], groups.affinity_order(), limits.groups
        )
        .select(*PAIR_KEY, F.col("place").alias("group_rank"), "min_discount")
        .join(activity.select("customer_id", "customer_primary_store"), "customer_id")
    )


def cross_sell_offers(
    top_groups: DataFrame,
    best_skus: DataFrame,
    shares: DataFrame,
    products: DataFrame,
    limits: CrossSellLimits,
) -> DataFrame:
    """Build offers for each top group's highest-margin SKU in the customer's primary store.

    The discount is the customer's lowest historical discount on the group, rounded up to a step.
    A SKU is excluded if it exceeds ``max_sku_share`` or its allowed margin share cannot cover the
    discount.
    """
    share = Ratio(F.col("sku_transactions"), F.col("group_transactions"))
    within_share_limit = shares.where(
        share.at_most(to_fraction(limits.max_sku_share) / 100)
    )
    eligible_skus = products.select("sku_id", "sku_name").join(
        within_share_limit, "sku_id", "left_semi"
    )
    store_skus = lookup(best_skus, eligible_skus, ["sku_id"]).withColumnRenamed(
        "transaction_store_id", "customer_primary_store"
    )
    depth = round_discount_up(F.col("min_discount"))
    margin_rate = Ratio.of_amounts(F.col("margin"), F.col("sku_retail_price"))
    return (
        lookup(top_groups, store_skus, ["customer_primary_store", "group_id"])
        .where(margin_rate.times(limits.margin_share).at_least(depth))
        .select(
            *PAIR_KEY,
            "sku_id",
            "sku_name",
            depth.cast("long").alias("offer_discount_depth"),
        )
    )


def combine_offers(
    offers_by_kind: Mapping[str, DataFrame], profiles: DataFrame
) -> DataFrame:
    """Union the three kinds of offer and add each customer's segment."""
    labelled = (
        df.withColumn("offer_kind", F.lit(kind)) for kind, df in offers_by_kind.items()
    )
    return (
        union_by_name(labelled, fill_missing=True)
        .join(profiles, "customer_id")
        .select(
            "customer_id",
            "offer_kind",
            "group_id",
            "sku_id",
            "required_check_measure",
            "required_transactions_count",
            "offer_discount_depth",
            "customer_segment",
        )
    )
