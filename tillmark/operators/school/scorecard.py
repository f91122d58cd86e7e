"""Per-peer scorecards combining check, XP, points, friend and attendance metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ordering import partition_by_range, with_running_totals
from tillmark.operators.school.points import compute_balances
from tillmark.operators.school.reviews import (
    FAILED,
    PASSED,
    PENDING,
    max_xp,
    has_outcome,
    aggregate_stage_states,
    with_outcome,
)
from tillmark.operators.school.social import count_friends
from tillmark.operators.skew import lookup
from tillmark.schemas import ENTRY
from tillmark.scratch import materialize

_CHECK_COUNTS = {f"{outcome}_checks": outcome for outcome in (PASSED, FAILED, PENDING)}


def _aggregate_check_results(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Count each peer's checks by outcome and sum their highest XP per task in one event scan."""
    return (
        with_outcome(
            checks.join(aggregate_stage_states(events, max_xp()), "check_id", "left")
        )
        .groupBy("peer", "task")
        .agg(
            *(
                F.count_if(has_outcome(outcome)).alias(name)
                for name, outcome in _CHECK_COUNTS.items()
            ),
            F.max("xp").alias("xp"),
        )
        .groupBy("peer")
        .agg(*(F.sum(name).alias(name) for name in (*_CHECK_COUNTS, "xp")))
    )


def _rank_xp_totals(scorecards: DataFrame) -> DataFrame:
    """Rank each distinct XP total, aggregating tied peers into one row to avoid skew."""
    sort_keys = [F.desc("xp")]
    peer_count = F.col("count")
    xp_counts = partition_by_range(scorecards.groupBy("xp").count(), sort_keys)
    return with_running_totals(xp_counts, sort_keys, {"as_good": peer_count}).select(
        "xp", (F.col("as_good") - peer_count + 1).alias("xp_rank")
    )


def peer_scorecard(
    peers: DataFrame,
    checks: DataFrame,
    events: DataFrame,
    ledger: DataFrame,
    links: DataFrame,
    swipes: DataFrame,
) -> DataFrame:
    """Return every peer's metrics and XP rank, filling missing metrics with 0."""
    campus_days = (
        swipes.where(F.col("direction") == ENTRY)
        .groupBy("peer")
        .agg(F.count_distinct("visit_date").alias("campus_days"))
    )
    metric_dfs = [
        _aggregate_check_results(checks, events),
        compute_balances(ledger),
        count_friends(links).select("peer", "friends_count"),
        campus_days,
    ]
    all_peers = peers.select(F.col("nickname").alias("peer"))
    scorecards = materialize(
        reduce(
            lambda acc, df: acc.join(df, "peer", "left"), metric_dfs, all_peers
        ).fillna(0)
    )
    return lookup(scorecards, _rank_xp_totals(scorecards), ["xp"]).select(
        "peer",
        *_CHECK_COUNTS,
        "xp",
        "xp_rank",
        "points_change",
        "friends_count",
        "campus_days",
    )
