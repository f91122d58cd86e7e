"""Experience points (XP): claim validation and per-peer totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.admission import is_accepted, build_verdict
from tillmark.operators.school.reviews import PASSED, has_outcome
from tillmark.operators.skew import lookup
from tillmark.schemas import XP


def get_xp_claims(events: DataFrame) -> DataFrame:
    return events.where(F.col("stage") == XP).select(
        "event_id", "check_id", "xp_amount"
    )


def with_xp_verdict(
    claims: DataFrame, outcomes: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to each claim: accepted, or the first validation rule it fails.

    A null amount or maximum does not count as a limit violation.
    """
    with_max_xp = lookup(
        outcomes, tasks.withColumnRenamed("title", "task"), ["task"], "left"
    )
    check_limits = with_max_xp.select(
        "check_id", has_outcome(PASSED).alias("passed"), "max_xp"
    )
    amount = F.col("xp_amount")
    verdict = build_verdict(
        unknown_check=F.isnull("passed"),
        negative=amount < 0,
        above_maximum=amount > F.col("max_xp"),
        not_passed=~F.col("passed"),
    )
    return lookup(claims, check_limits, ["check_id"], "left").select(
        *claims.columns, verdict.alias("verdict")
    )


def split_claims_by_verdict(validated_claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into accepted and rejected, keeping ``verdict`` only on the rejected ones."""
    return validated_claims.where(is_accepted()).drop(
        "verdict"
    ), validated_claims.where(~is_accepted())


def passed_tasks_xp(outcomes: DataFrame, claims: DataFrame) -> DataFrame:
    """Return claims for passed checks, with the task title truncated at its first underscore."""
    return lookup(claims, outcomes.where(has_outcome(PASSED)), ["check_id"]).select(
        "event_id",
        "peer",
        F.substring_index("task", "_", 1).alias("task"),
        F.col("xp_amount").alias("xp"),
    )


def total_xp(checks: DataFrame, claims: DataFrame) -> DataFrame:
    """Sum each peer's XP, counting only the highest claim per task."""
    max_amount = F.max("xp_amount").alias("xp_amount")
    return (
        claims.dropna(subset="xp_amount")
        .groupBy("check_id")
        .agg(max_amount)
        .join(checks.dropna(subset="peer"), "check_id")
        .groupBy("peer", "task")
        .agg(max_amount)
        .groupBy("peer")
        .agg(F.sum("xp_amount").alias("xp"))
    )


def max_xp_peer(totals: DataFrame) -> DataFrame:
    """Return the peer with the most XP, breaking ties by nickname in ascending order."""
    return totals.orderBy(F.desc("xp"), "peer").limit(1)
