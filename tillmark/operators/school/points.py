"""Points ledger operators. A peer pays the reviewer one point when a review of their work starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.fields import START
from tillmark.operators.admission import is_accepted
from tillmark.operators.ordering import (
    partition_by_range,
    with_row_number,
    with_running_aggregate,
)
from tillmark.operators.school.reviews import is_event
from tillmark.operators.skew import lookup
from tillmark.schemas import P2P, POINTS
from tillmark.scratch import materialize_with_metric

PAIR_KEY = ("checking_peer", "checked_peer")
START_KEY = ["check_id", "event_id", "checking_peer"]


def get_ledger_entries(links: DataFrame) -> DataFrame:
    """Return stored transfers where both peers are non-null. A pair may have multiple rows."""
    return (
        links.where(F.col("kind") == POINTS)
        .dropna(subset=["peer1", "peer2"])
        .select(
            F.col("peer1").alias("checking_peer"),
            F.col("peer2").alias("checked_peer"),
            "link_id",
            F.zeroifnull("points_amount").alias("points_amount"),
        )
    )


def build_signed_ledger(ledger: DataFrame) -> DataFrame:
    """Compute each pair's signed amount (negated if the reverse amount is larger) and net amount.

    Both directions of a pair are aggregated in one group to avoid a self-join.
    """
    receiver, payer, amount = (F.col(name) for name in (*PAIR_KEY, "points_amount"))
    totals = ledger.groupBy(
        F.least(*PAIR_KEY).alias("low"), F.greatest(*PAIR_KEY).alias("high")
    ).agg(
        F.sum(F.when(receiver <= payer, amount)).alias("to_low"),
        F.sum(F.when(receiver >= payer, amount)).alias("to_high"),
    )
    forward, reverse = F.col("own"), F.col("reverse")
    return (
        totals.selectExpr("""stack(2, low, high, to_low, to_high,
                        high, low, if(low = high, NULL, to_high), to_low)
               AS (peer1, peer2, own, reverse)""")
        .dropna(subset="own")
        .select(
            "peer1",
            "peer2",
            F.when(reverse > forward, -forward)
            .otherwise(forward)
            .alias("points_amount"),
            (forward - F.zeroifnull(reverse)).alias("points_net"),
        )
    )


def compute_turnover(ledger: DataFrame) -> DataFrame:
    """Sum the points earned and paid by each peer."""
    is_receiver = F.col("side") == 0
    amount = F.col("points_amount")
    return (
        ledger.select(amount, F.posexplode(F.array(*PAIR_KEY)).alias("side", "peer"))
        .groupBy("peer")
        .agg(
            F.sum(F.when(is_receiver, amount).otherwise(0)).alias("points_earned"),
            F.sum(F.when(is_receiver, 0).otherwise(amount)).alias("points_paid"),
        )
    )


def compute_balances(ledger: DataFrame) -> DataFrame:
    """Compute each peer's balance as points earned minus points paid."""
    return compute_turnover(ledger).selectExpr(
        "peer", "points_earned - points_paid AS points_change"
    )


def compute_net_transfers(signed_ledger: DataFrame) -> DataFrame:
    """Reduce a signed ledger to one net transfer per unordered pair, preserving all balances."""
    net = F.col("points_net")
    net_to_lower = F.max(F.when(F.col("peer1") <= F.col("peer2"), net).otherwise(-net))
    by_pair = signed_ledger.groupBy(
        F.least("peer1", "peer2"), F.greatest("peer1", "peer2")
    )
    return by_pair.agg(net_to_lower).toDF(*PAIR_KEY, "points_amount")


def get_review_starts(events: DataFrame) -> DataFrame:
    """Return review start events with a non-null check ID, event ID and checking peer."""
    return events.where(is_event(P2P, START)).select(*START_KEY).dropna()


def build_payments(starts: DataFrame, checks: DataFrame) -> DataFrame:
    """Build ledger entries from review starts, skipping unknown checks and null checked peers."""
    payers = checks.select("check_id", F.col("peer").alias("checked_peer")).dropna()
    return (
        starts.groupBy("check_id", "checking_peer")
        .agg(
            F.count("*").alias("points_amount"), F.min("event_id").alias("first_event")
        )
        .join(payers, "check_id")
        .select(*PAIR_KEY, "points_amount", "first_event")
    )


def aggregate_pair_totals(entries: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate entries and payments per pair: total points, lowest link ID and first start event."""
    return (
        entries.unionByName(payments, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("link_id").alias("link_id"),
            F.sum("points_amount").alias("points_amount"),
            F.min("first_event").alias("first_event"),
        )
    )


def build_ledger_upserts(
    ledger: DataFrame | None, totals: DataFrame, last_link_id: int
) -> tuple[DataFrame, int]:
    """Return the ledger rows to upsert after adding the pair ``totals``, and the new last link ID.

    Each pair keeps its lowest link ID. Pairs without one are marked ``inserted`` and assigned IDs
    after ``last_link_id`` in order of first payment. Other pairs are marked ``updated`` if they
    have payments, or ``unchanged`` if they only carry over stored entries.
    """
    if ledger is not None:
        existing = ledger.withColumnsRenamed(
            {"link_id": "known_link", "points_amount": "so_far"}
        )
        totals = totals.join(existing, list(PAIR_KEY), "left").withColumns(
            {
                "link_id": F.coalesce("known_link", "link_id"),
                "points_amount": F.zeroifnull("so_far") + F.col("points_amount"),
            }
        )
    action = (
        F.when(F.isnull("link_id"), "inserted")
        .when(F.isnull("first_event"), "unchanged")
        .otherwise("updated")
    )
    totals, insert_count = materialize_with_metric(
        totals.withColumn("action", action), F.count_if(F.isnull("link_id"))
    )
    upserts = totals.dropna(subset="link_id")
    if insert_count:
        new_pairs = totals.where("link_id IS NULL")
        upserts = upserts.unionByName(
            with_row_number(new_pairs, ["first_event"], "link_id", last_link_id)
        )
    return (
        upserts.select(*PAIR_KEY, "link_id", "points_amount", "action"),
        last_link_id + insert_count,
    )


def with_running_pair_totals(
    validated_calls: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add the pair's inclusive running total, ``points_amount``, to each accepted review start.

    ``ledger`` must hold the final totals after all the calls have been applied.
    """
    is_payment = is_accepted() & F.col("status").eqNullSafe(START)
    pair_key = ["checking_peer", "peer"]
    newest_first = partition_by_range(
        validated_calls.where(is_payment), [F.desc("line_id")]
    )
    starts = with_running_aggregate(
        newest_first, pair_key, F.sum, F.lit(1), "from_here_on"
    )
    totals = ledger.selectExpr(
        "checking_peer", "checked_peer AS peer", "points_amount AS total"
    )
    return (
        lookup(starts, totals, pair_key)
        .selectExpr(
            *validated_calls.columns, "total - from_here_on + 1 AS points_amount"
        )
        .unionByName(validated_calls.where(~is_payment), allowMissingColumns=True)
    )


def statement(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each peer's balance before and after ``payments``, which ``ledger`` already includes."""
    return (
        compute_balances(ledger)
        .join(compute_turnover(payments), "peer", "left")
        .fillna(0)
        .selectExpr(
            "peer",
            "points_change - points_earned + points_paid AS points_before",
            "points_earned",
            "points_paid",
            "points_change AS points_after",
        )
    )
