"""Campaign settlement: find each offer's qualifying purchase and compute the reward owed."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.exact import MONEY_TOTAL_TYPE, Ratio
from tillmark.functions.times import timestamp
from tillmark.operators.ordering import with_row_number
from tillmark.operators.retail.offers import Campaign
from tillmark.operators.sieve import prefilter_by_keys
from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.scratch import materialize

_OFFER_KEY = ["customer_id", "offer_kind", "group_id"]
_CHRONOLOGICAL_ORDER = ["transaction_datetime", "transaction_id"]


def _find_qualifying_purchases(
    offers: DataFrame, purchases: DataFrame, visits: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each offer to every purchase that meets its condition. Nulls never qualify."""

    def filter_offers(kind: str) -> DataFrame:
        return offers.where(F.col("offer_kind") == kind)

    average_check_matches = lookup(
        purchases, filter_offers("average_check"), ["customer_id"]
    ).where("transaction_summ >= required_check_measure")
    visit_frequency_matches = (
        filter_offers("visit_frequency")
        .join(visits, "customer_id")
        .withColumn(
            "position", F.try_add("positions_before", "required_transactions_count")
        )
        .join(purchases, ["customer_id", "position"])
    )
    purchased_lines = lookup(
        lines.where("sku_amount > 0"), purchases, ["transaction_id"]
    )
    cross_sell_matches = lookup(
        purchased_lines, filter_offers("cross_sell"), ["customer_id", "sku_id"]
    )
    return union_by_name(
        df.select(*_OFFER_KEY, "sku_id", "position", "transaction_id")
        for df in (average_check_matches, visit_frequency_matches, cross_sell_matches)
    )


def settlement(
    offers: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Return the customer's visit count, first qualifying purchase and reward for each offer.

    The reward is the offer's discount on that purchase's gross value for the offer's group, or its
    SKU if specified; it is rounded to two decimal places and never negative. Visits are numbered
    with one global sort, which spreads high-volume customers across tasks to avoid skew.
    """
    in_campaign = F.col("transaction_datetime").between(
        *map(timestamp, (campaign.start, campaign.end))
    )
    numbered_purchases = with_row_number(
        purchases.where(in_campaign), ["customer_id", *_CHRONOLOGICAL_ORDER], "position"
    )
    visits = numbered_purchases.groupBy("customer_id").agg(
        F.count("*").alias("campaign_visits"),
        (F.min("position") - 1).alias("positions_before"),
    )
    projected_lines = lines.select("transaction_id", "sku_id", "sku_amount", "sku_summ")
    candidate_lines = prefilter_by_keys(
        projected_lines, numbered_purchases, ["transaction_id"]
    )
    campaign_lines = materialize(
        lookup(candidate_lines, numbered_purchases, ["transaction_id"], "left_semi")
    )
    fulfilled_offers = materialize(
        _find_qualifying_purchases(offers, numbered_purchases, visits, campaign_lines)
        .groupBy(*_OFFER_KEY, F.col("sku_id").alias("offered_sku"))
        .agg(F.min_by("transaction_id", "position").alias("transaction_id"))
    )
    lines_with_groups = lookup(
        campaign_lines, products.select("sku_id", "group_id"), ["sku_id"]
    )
    reward_bases = (
        lookup(lines_with_groups, fulfilled_offers, ["transaction_id", "group_id"])
        .where("offered_sku IS NULL OR offered_sku = sku_id")
        .groupBy(*_OFFER_KEY)
        .agg(F.sum("sku_summ").alias("reward_base"))
    )
    reward_base = F.zeroifnull("reward_base").cast(MONEY_TOTAL_TYPE)
    # Multiplying the amount by the discount percentage gives the reward in cents.
    reward_cents = (
        Ratio.mean(reward_base, F.lit(1)).times(F.col("offer_discount_depth")).rounded()
    )
    reward_amount = F.greatest(reward_cents, F.lit(0)) * F.lit(Decimal("0.01"))
    return (
        offers.join(visits, "customer_id", "left")
        .join(fulfilled_offers, _OFFER_KEY, "left")
        .join(reward_bases, _OFFER_KEY, "left")
        .select(
            *_OFFER_KEY,
            "offer_discount_depth",
            F.zeroifnull("campaign_visits").alias("campaign_visits"),
            F.col("transaction_id").alias("reward_transaction_id"),
            reward_base.alias("reward_base"),
            reward_amount.cast("decimal(28,2)").alias("reward_amount"),
        )
    )
