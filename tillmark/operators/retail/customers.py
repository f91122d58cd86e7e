"""Customer profiles: spend, visit frequency, churn, segment and primary store."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import MONEY_TOTAL_TYPE, Ratio
from tillmark.functions.times import MICROS_PER_DAY, micros_between, timestamp
from tillmark.operators.ordering import with_row_number
from tillmark.operators.sizing import (
    SINGLE_SORT_WEIGHT,
    repartition_if_large,
    partitioned_lookup,
    aggregate_and_lookup,
    estimate_task_count,
)
from tillmark.operators.skew import top_n_per_group
from tillmark.operators.stacking import union_by_name

# Segment labels from the top tier down, and the cutoffs for the first two tiers as cumulative
# percentages of all customers.
CHECK_TIERS = ("High", "Medium", "Low")
FREQUENCY_TIERS = ("Often", "Occasionally", "Rarely")
TIER_PERCENTS = (10, 35)

# Churn labels, and the maximum churn rates for the first two tiers.
CHURN_TIERS = ("Low", "Medium", "High")
CHURN_THRESHOLDS = (2, 5)

SegmentNumbers = Mapping[tuple[str, str, str], int]

# Maps (spend, frequency, churn) labels to segments 1 to 27, starting from the lowest tier of each.
SEGMENT_NUMBERS: SegmentNumbers = {
    labels: number
    for number, labels in enumerate(
        product(reversed(CHECK_TIERS), reversed(FREQUENCY_TIERS), CHURN_TIERS), start=1
    )
}
SEGMENT_LABEL_COLUMNS = (
    "customer_average_check_segment",
    "customer_frequency_segment",
    "customer_churn_segment",
)
NO_SEGMENT = 0
NEW_CUSTOMER_SEGMENT = -1

_RECENT_VISIT_COUNT = 3
# Log-scale histogram bands are about 0.1% wide. Ties are split into blocks of 2**16 customer ids.
_BANDS_PER_FOLD, _BLOCK_BITS = 1000, 16


def join_card_holders(
    cards: DataFrame, transactions: DataFrame, num_tasks: int = 0, how: str = "inner"
) -> DataFrame:
    """Join transactions to their card holders, adding ``customer_id``.

    A ``left`` join keeps unmatched transactions. If ``num_tasks`` is set, hot card keys are spread
    across several tasks.
    """
    skew_spec = transactions, "transaction_id"
    return partitioned_lookup(
        transactions,
        _get_card_holders(cards),
        ["customer_card_id"],
        num_tasks,
        how,
        skew_spec,
    )


def _get_card_holders(cards: DataFrame) -> DataFrame:
    return cards.select("customer_card_id", "customer_id").dropna()


def is_purchased_as_of(as_of: datetime) -> Column:
    """Return whether a purchase was made on or before the analysis date."""
    return F.col("transaction_datetime") <= timestamp(as_of)


def latest_first_order() -> list[Column]:
    """Return the sort order for newest purchases first, breaking ties by highest id."""
    return [F.desc("transaction_datetime"), F.desc("transaction_id")]


def card_activity(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate purchases by card and ``keys``.

    Pre-aggregating before the holder lookup reduces even the most skewed card to a few rows.
    """
    return transactions.groupBy("customer_card_id", *keys).agg(*_purchase_aggregates())


def _purchase_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        F.count("transaction_summ").alias("amount_count"),
        F.sum("transaction_summ").alias("amount_total"),
        F.min("transaction_datetime").alias("first_purchase"),
        F.max("transaction_datetime").alias("last_purchase"),
    ]


def activity_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial purchase totals."""
    return [
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("amount_count").alias("amount_count"),
        F.sum("amount_total").cast(MONEY_TOTAL_TYPE).alias("amount_total"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]


def aggregate_customer_activity(
    cards: DataFrame, transactions: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate purchases by customer and ``keys``, across all of the customer's cards.

    Aggregates per card and then per customer, with parallelism scaled to the input size. Hot card
    keys are spread across several tasks.
    """
    num_tasks = estimate_task_count(transactions, SINGLE_SORT_WEIGHT)
    card_keys = ["customer_card_id", *keys]
    customer_keys = ["customer_id", *keys]
    per_card = aggregate_and_lookup(
        transactions,
        _get_card_holders(cards),
        card_keys,
        card_activity,
        num_tasks,
        "transaction_id",
    )
    return (
        repartition_if_large(per_card, customer_keys, num_tasks)
        .groupBy(*customer_keys)
        .agg(*activity_merge_aggregates())
    )


def aggregate_visits(
    cards: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate purchases by customer, store and ``analysed`` (made on or before ``as_of``)."""
    flagged = transactions.withColumn("analysed", is_purchased_as_of(as_of))
    return aggregate_customer_activity(
        cards, flagged, "analysed", "transaction_store_id"
    )


def roll_up_visits(visits: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_visits`` to one row per customer."""
    partitioned = repartition_if_large(
        visits, ["customer_id"], estimate_task_count(visits, SINGLE_SORT_WEIGHT)
    )
    return partitioned.groupBy("customer_id").agg(*activity_merge_aggregates())


def last_purchases(
    cards: DataFrame, transactions: DataFrame, limit: int, with_ties: bool = False
) -> DataFrame:
    """Return each customer's latest ``limit`` purchases, plus timestamp ties if ``with_ties``.

    The limit is first applied per card, on the map side.
    """
    order_by, rank_func = (
        (latest_first_order()[:1], F.rank)
        if with_ties
        else (latest_first_order(), F.row_number)
    )
    per_card = top_n_per_group(
        transactions, ["customer_card_id"], order_by, limit, rank_func
    )
    customer_purchases = join_card_holders(cards, per_card)
    return top_n_per_group(
        customer_purchases, ["customer_id"], order_by, limit, rank_func
    )


def compute_activity_with_stores(
    visits: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return ``roll_up_visits`` totals with the most visited store, its share and the primary store.

    ``visits`` holds the totals of ``transactions``. Ties on visit count are broken by latest visit,
    then by highest store id. If the last three purchases reference only one store, it is the
    primary store; otherwise the most visited store is.
    """
    return build_activity_from_visits(
        visits, last_purchases(cards, transactions, _RECENT_VISIT_COUNT)
    )


def merge_visit_totals(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Merge ``purchases``, which must have ``customer_id``, into totals per customer and store."""
    keys = "customer_id", "transaction_store_id"
    new_totals = purchases.groupBy(*keys).agg(*_purchase_aggregates())
    return (
        visits.unionByName(new_totals).groupBy(*keys).agg(*activity_merge_aggregates())
    )


def get_recent_visits(*purchases: DataFrame) -> DataFrame:
    """Union ``purchases`` and keep each customer's latest few, which determine the primary store."""
    columns = (
        "customer_id",
        "transaction_id",
        "transaction_datetime",
        "transaction_store_id",
    )
    visits = union_by_name(df.select(*columns) for df in purchases)
    return top_n_per_group(
        visits, ["customer_id"], latest_first_order(), _RECENT_VISIT_COUNT
    ).drop("place")


def build_activity_from_visits(
    visits: DataFrame, recent_visits: DataFrame
) -> DataFrame:
    """Build the ``compute_activity_with_stores`` result from precomputed inputs.

    ``visits`` holds totals per customer and store. ``recent_visits`` is from ``get_recent_visits``.
    """
    store = F.col("transaction_store_id")
    most_visited = F.max(F.struct("transaction_count", "last_purchase", store))
    activity = visits.groupBy("customer_id").agg(
        *activity_merge_aggregates(),
        most_visited["transaction_store_id"].alias("top_store"),
        (F.max("transaction_count") / F.sum("transaction_count")).alias(
            "top_store_share"
        ),
    )
    recent_stores = recent_visits.groupBy("customer_id").agg(
        F.when(F.min(store) == F.max(store), F.min(store)).alias("recent_store")
    )
    return (
        activity.join(recent_stores, "customer_id", "left")
        .withColumn("customer_primary_store", F.coalesce("recent_store", "top_store"))
        .drop("recent_store")
    )


def average_check() -> Ratio:
    """Return the mean non-null purchase amount of an activity row."""
    return Ratio.mean(F.col("amount_total"), F.col("amount_count"))


def visit_interval() -> Ratio:
    """Return the microseconds from first to last purchase, divided by the purchase count."""
    span = micros_between(F.col("first_purchase"), F.col("last_purchase"))
    return Ratio(span, F.col("transaction_count"))


def micros_to_days(micros: Ratio | Column) -> Column:
    """Convert a duration in microseconds to fractional days."""
    return Ratio.of(micros).over(Ratio.of(MICROS_PER_DAY)).value()


def idle_micros(as_of: datetime) -> Column:
    """Return the microseconds from an activity row's last purchase to the analysis date."""
    return micros_between(F.col("last_purchase"), timestamp(as_of))


def with_measures(activity: DataFrame) -> DataFrame:
    """Add the average purchase value and the visit frequency, in days per purchase."""
    return activity.withColumns(
        {
            "customer_average_check": average_check().value(),
            "customer_frequency": micros_to_days(visit_interval()),
        }
    )


def _tier_label(labels: Sequence[str], tier_flags: Sequence[Column]) -> Column:
    return (
        F.when(tier_flags[0], labels[0])
        .when(tier_flags[1], labels[1])
        .otherwise(labels[2])
    )


def _rank_key(measure: Ratio) -> Column:
    """Build a unique sort key per customer: ``measure`` ascending with nulls last, then id."""
    return F.struct(
        F.isnull(measure.numerator).alias("unknown"),
        measure.sort_key().alias("measure"),
        F.col("customer_id"),
    )


def _compute_tier_flags(
    activity: DataFrame, standings: Sequence[Column]
) -> list[list[Column]]:
    """For each rank key in ``standings``, flag whether a customer is within each tier cutoff.

    A single distributed sort finds the cutoff rows. Only those are collected to the driver, and
    all customers are then labelled by comparison with them, which avoids a join.
    """
    customer_count = activity.count()
    exploded = activity.select(
        F.posexplode(F.array(*standings)).alias("list", "standing")
    )
    tier_sizes = [customer_count * percent // 100 for percent in TIER_PERCENTS]
    cutoff_positions = [
        index * customer_count + size
        for index in range(len(standings))
        for size in tier_sizes
    ]
    cutoffs = dict(
        with_row_number(exploded, ["list", "standing"], "position")
        .where(F.col("position").isin(cutoff_positions))
        .select("position", F.to_json("standing"))
        .collect()
    )

    def is_within_cutoff(index: int, size: int) -> Column:
        if size == 0:
            return F.lit(False)
        cutoff_json = F.lit(cutoffs[index * customer_count + size])
        return standings[index] <= F.from_json(
            cutoff_json, exploded.schema["standing"].dataType
        )

    return [
        [is_within_cutoff(index, size) for size in tier_sizes]
        for index in range(len(standings))
    ]


def _compute_tier_flags_lazily(
    activity: DataFrame, standings: Sequence[Column]
) -> list[list[Column]]:
    """Express ``_compute_tier_flags`` as a subquery, for plans that must not trigger eager actions.

    A histogram over narrow bands of the measure locates each tier cutoff, and only those bands are
    sorted. Large groups of ties, such as all one-time buyers, are counted in blocks.
    """
    integer_part = F.col("standing.measure.whole")
    band = F.signum(integer_part) * F.floor(
        F.log1p(F.abs(integer_part)) * _BANDS_PER_FOLD
    )
    exploded = activity.select(
        F.posexplode(F.array(*standings)).alias("list", "standing")
    )
    exploded = exploded.withColumn("band", F.coalesce(band, F.lit(float("inf"))))
    ranking_window = Window.partitionBy("list")
    cutoff_bands = (
        exploded.groupBy("list", "band")
        .count()
        .withColumn("through", F.sum("count").over(ranking_window.orderBy("band")))
        .withColumn("everyone", F.sum("count").over(ranking_window))
        .withColumn("share", F.explode(F.lit(list(TIER_PERCENTS))))
        .withColumn("place", F.expr("everyone * share div 100 - through + count"))
        .where("place BETWEEN 1 AND count")
    )
    block = F.shiftright("standing.customer_id", _BLOCK_BITS).alias("block")
    band_window = Window.partitionBy("list", "share").orderBy("measure", "block")
    cutoffs = (
        exploded.join(F.broadcast(cutoff_bands), ["list", "band"])
        .groupBy(
            "list", "share", "place", F.col("standing.measure").alias("measure"), block
        )
        .agg(F.sort_array(F.collect_list("standing")).alias("ties"))
        .withColumn("beyond", F.sum(F.size("ties")).over(band_window) - F.col("place"))
        .where("beyond BETWEEN 0 AND size(ties) - 1")
        .selectExpr(
            "struct(list * 100 + share, ties[int(size(ties) - beyond - 1)]) AS last_one"
        )
        .agg(F.map_from_entries(F.collect_list("last_one")))
        .scalar()
    )
    return [
        [
            rank_key <= F.try_element_at(cutoffs, F.lit(index * 100 + percent))
            for percent in TIER_PERCENTS
        ]
        for index, rank_key in enumerate(standings)
    ]


def with_segments(
    activity: DataFrame,
    as_of: datetime,
    segment_map: SegmentNumbers = SEGMENT_NUMBERS,
    lazily=False,
) -> DataFrame:
    """Add spend, frequency and churn measures, their tier labels and the segment number.

    The top 10% of customers by spend are High and the next 25% Medium; frequency uses the same
    percentages. Ties are broken by lowest id. Churn is the time since the last purchase divided by
    the average visit interval. ``activity`` is scanned several times, so pass it materialized.
    ``lazily`` gives the same result without triggering any Spark actions.
    """
    spend_descending = Ratio(-average_check().numerator, F.col("amount_count"))
    spend_flags, frequency_flags = (
        _compute_tier_flags_lazily if lazily else _compute_tier_flags
    )(activity, [_rank_key(spend_descending), _rank_key(visit_interval())])
    inactive_micros = idle_micros(as_of)
    churn = Ratio.of(inactive_micros).over(visit_interval())
    churn_tier = _tier_label(
        CHURN_TIERS, [churn.at_most(limit) for limit in CHURN_THRESHOLDS]
    )
    labelled = with_measures(activity).withColumns(
        {
            "customer_average_check_segment": _tier_label(CHECK_TIERS, spend_flags),
            "customer_frequency_segment": _tier_label(FREQUENCY_TIERS, frequency_flags),
            "customer_inactive_period": micros_to_days(inactive_micros),
            "customer_churn_rate": churn.value(),
            "customer_churn_segment": F.when(churn.denominator != 0, churn_tier),
        }
    )
    segment_json = json.dumps(
        {"/".join(labels): number for labels, number in segment_map.items()}
    )
    segment_lookup = F.from_json(F.lit(segment_json), "map<string, int>")
    lookup_key = F.concat_ws("/", *SEGMENT_LABEL_COLUMNS)
    return labelled.withColumn(
        "customer_segment", F.try_element_at(segment_lookup, lookup_key)
    )


def load_segment_numbers(segments: DataFrame) -> SegmentNumbers:
    """Load segment numbers for the 27 label combinations, keeping the lowest of any duplicates."""
    tiers = CHECK_TIERS, FREQUENCY_TIERS, CHURN_TIERS
    for name, labels in zip(SEGMENT_LABEL_COLUMNS, tiers, strict=True):
        segments = segments.where(F.col(name).isin(*labels))
    deduplicated = segments.groupBy(*SEGMENT_LABEL_COLUMNS).agg(
        F.min("customer_segment")
    )
    return {tuple(labels): number for *labels, number in deduplicated.collect()}


def build_customer_profiles(
    activity: DataFrame,
    as_of: datetime,
    segment_map: SegmentNumbers = SEGMENT_NUMBERS,
    lazily=False,
) -> DataFrame:
    """Build one customer profile per row of ``compute_activity_with_stores``."""
    return with_segments(activity, as_of, segment_map, lazily).select(
        "customer_id",
        "customer_average_check",
        "customer_average_check_segment",
        "customer_frequency",
        "customer_frequency_segment",
        "customer_inactive_period",
        "customer_churn_rate",
        "customer_churn_segment",
        "customer_segment",
        "customer_primary_store",
    )


def approximate_segments(activity: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Assign spend and frequency labels using approximate quantiles, which avoids a sort.

    Each cutoff is off by at most ``1 / accuracy`` of the customers, and equal values share a label.
    ``activity`` is scanned twice, so pass it materialized.
    """
    measures = with_measures(activity)
    spend = F.coalesce(-F.col("customer_average_check"), F.lit(float("inf")))
    frequency = F.col("customer_frequency")
    quantiles = [percent / 100 for percent in TIER_PERCENTS]
    customer_count, spend_cutoffs, frequency_cutoffs = measures.agg(
        F.count("*"),
        F.percentile_approx(spend, quantiles, accuracy),
        F.percentile_approx(frequency, quantiles, accuracy),
    ).first()

    def build_tier_flags(measure: Column, cutoffs: Sequence[float]) -> list[Column]:
        return [
            (
                measure <= cutoffs[tier]
                if customer_count * percent >= 100
                else F.lit(False)
            )
            for tier, percent in enumerate(TIER_PERCENTS)
        ]

    spend_tier = _tier_label(CHECK_TIERS, build_tier_flags(spend, spend_cutoffs))
    frequency_tier = _tier_label(
        FREQUENCY_TIERS, build_tier_flags(frequency, frequency_cutoffs)
    )
    return measures.select(
        "customer_id",
        "customer_average_check",
        spend_tier.alias("customer_average_check_segment"),
        "customer_frequency",
        frequency_tier.alias("customer_frequency_segment"),
    )


def segment_numbers(segmented: DataFrame, name: str = "customer_segment") -> DataFrame:
    """Return each customer's segment number, or 0 for one-time buyers, who have no segment."""
    number = F.coalesce("customer_segment", F.lit(NO_SEGMENT))
    return segmented.select("customer_id", number.alias(name))


def count_segment_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count customers per segment transition. New customers have a ``from_segment`` of -1."""
    return (
        segment_numbers(later, "to_segment")
        .join(segment_numbers(earlier, "from_segment"), "customer_id", "left")
        .fillna({"from_segment": NEW_CUSTOMER_SEGMENT})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
    )
