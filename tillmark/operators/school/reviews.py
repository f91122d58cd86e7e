"""Check outcomes and review metrics.

A check is one attempt at a task. It consists of a peer review (stage ``p2p``), optionally followed
by an automated test (``autotest``), and may have claims for experience points (``xp``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.exact import Ratio, percent
from tillmark.functions.fields import FAILURE, START, STATUSES, SUCCESS
from tillmark.functions.times import SECONDS_PER_DAY
from tillmark.operators.ordering import partition_by_range, with_running_totals
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.reading import Reading, explode_by_reading
from tillmark.schemas import AUTOTEST, P2P, XP
from tillmark.scratch import materialize

PASSED = "passed"
FAILED = "failed"
PENDING = "pending"

# Minimum fraction of the task's maximum XP that a check must earn to count as good.
_GOOD_XP_SHARE = 0.8


def is_event(stage: str, *statuses: str) -> Column:
    return (F.col("stage") == stage) & F.col("status").isin(*statuses)


def has_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def filter_stage_events(events: DataFrame) -> DataFrame:
    """Keep start and finish events for reviews and autotests, dropping unrecognized statuses."""
    return events.where(
        F.col("stage").isin(P2P, AUTOTEST) & F.col("status").isin(*STATUSES)
    )


def _state(stage: str) -> Column:
    """Aggregate a stage's events to the highest-priority status: Failure > Success > Start."""
    statuses = F.lit(list(STATUSES))
    priority = F.array_position(statuses, F.col("status")).cast("int")
    return F.get(statuses, F.max(F.when(F.col("stage") == stage, priority)) - 1)


def aggregate_stage_states(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events per check into review start and end times, stage states and ``extra_aggs``.

    The built-in aggregates use only min and max, so they tolerate duplicate and out-of-order
    events and also work in streaming queries.
    """
    secs = F.col("event_secs")
    return events.groupBy("check_id").agg(
        F.min(F.when(is_event(P2P, START), secs)).alias("start_secs"),
        F.max(F.when(is_event(P2P, SUCCESS, FAILURE), secs)).alias("end_secs"),
        _state(P2P).alias("p2p_state"),
        _state(AUTOTEST).alias("autotest_state"),
        *extra_aggs,
    )


def max_xp() -> Column:
    """Return a check's highest XP claim, as an extra aggregate for ``aggregate_stage_states``."""
    return F.max(F.when(F.col("stage") == XP, F.col("xp_amount"))).alias("xp")


def with_outcome(states: DataFrame) -> DataFrame:
    """Add an ``outcome`` column derived from the stage states.

    A check fails if either stage failed, passes if its review and autotest (if any) succeeded,
    and is otherwise pending.
    """
    review = F.col("p2p_state")
    autotest = F.coalesce("autotest_state", F.lit(SUCCESS))
    return states.withColumn(
        "outcome",
        F.when((review == FAILURE) | (autotest == FAILURE), FAILED)
        .when((review == SUCCESS) & (autotest == SUCCESS), PASSED)
        .otherwise(PENDING),
    )


def review_outcomes(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Return every check with its stage states and outcome (passed, failed or pending)."""
    return with_outcome(
        checks.join(
            aggregate_stage_states(filter_stage_events(events)), "check_id", "left"
        )
    )


def compute_success_rate(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Compute success and failure percentages for autotests (``CODE``) or whole checks (``SPEC``)."""
    states = aggregate_stage_states(
        filter_stage_events(events),
        F.count_if(is_event(AUTOTEST, SUCCESS)).alias("successes"),
        F.count_if(is_event(AUTOTEST, FAILURE)).alias("failures"),
    )
    known_checks = checks.select("check_id", F.lit(True).alias("stored"))

    def rates(passed: Column, failed: Column) -> dict[str, Column]:
        return {
            "successful": percent(passed, passed + failed),
            "unsuccessful": percent(failed, passed + failed),
        }

    outcome_counts = (
        F.count_if(F.col("stored") & has_outcome(outcome))
        for outcome in (PASSED, FAILED)
    )
    return (
        with_outcome(states)
        .join(known_checks, "check_id", "left")
        .select(
            explode_by_reading(
                rates(F.sum("successes"), F.sum("failures")), rates(*outcome_counts)
            )
        )
    )


def top_task_per_day(checks: DataFrame) -> DataFrame:
    """Return the most frequently checked task for each day, including ties."""
    counts = (
        checks.dropna(subset=["check_date", "task"])
        .groupBy("check_date", "task")
        .agg(F.count("*").alias("check_count"))
    )
    return top_n_per_group(
        counts, ["check_date"], [F.desc("check_count")], 1, F.rank
    ).drop("place")


def last_review_duration(events: DataFrame) -> DataFrame:
    """Return the duration in seconds of the review with the last recorded finish event.

    Handles reviews that span midnight.
    """
    last_finish = (
        events.where(is_event(P2P, SUCCESS, FAILURE) & F.isnotnull("check_id"))
        .orderBy(F.desc("event_id"))
        .select("check_id", "event_secs")
        .limit(1)
    )
    start_secs = (
        events.where(is_event(P2P, START))
        .join(F.broadcast(last_finish), "check_id", "left_semi")
        .agg(F.min("event_secs"))
        .scalar()
    )
    return last_finish.withColumn(
        "elapsed", F.col("event_secs").cast("long") - start_secs
    ).selectExpr(
        "check_id", f"elapsed + if(elapsed < 0, {SECONDS_PER_DAY}, 0) AS duration_secs"
    )


def birthday_reviews(
    peers: DataFrame, checks: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the percentages of all peers who passed and who failed a check on their birthday.

    ``CODE`` uses only the peer review events; ``SPEC`` uses the outcome of the whole check.
    """

    def month_day_key(date_col: str) -> Column:
        return (F.month(date_col) * 100 + F.dayofmonth(date_col)).alias("day_of_year")

    birthday_checks = lookup(
        checks.select("check_id", "peer", month_day_key("check_date")),
        peers.select(F.col("nickname").alias("peer"), month_day_key("birthday")),
        ["peer", "day_of_year"],
    )
    states = aggregate_stage_states(
        lookup(filter_stage_events(events), birthday_checks, ["check_id"]),
        F.first("peer").alias("peer"),
        F.bool_or(is_event(P2P, SUCCESS)).alias("review_succeeded"),
    )
    flags = {
        "good_review": F.col("review_succeeded"),
        "bad_review": F.col("p2p_state") == FAILURE,
        "good_check": has_outcome(PASSED),
        "bad_check": has_outcome(FAILED),
    }
    peer_flags = (
        with_outcome(states)
        .groupBy("peer")
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
    )
    peer_count = peers.agg(F.count("*")).scalar()

    def rates(success_col: str, failure_col: str) -> dict[str, Column]:
        return {
            "successful": percent(F.col(success_col), peer_count),
            "unsuccessful": percent(F.col(failure_col), peer_count),
        }

    return peer_flags.agg(*(F.count_if(name).alias(name) for name in flags)).select(
        explode_by_reading(
            rates("good_review", "bad_review"), rates("good_check", "bad_check")
        )
    )


def lucky_days(
    checks: DataFrame,
    events: DataFrame,
    tasks: DataFrame,
    min_run: int,
    reading: Reading = Reading.CODE,
) -> DataFrame:
    """Return days with at least ``min_run`` consecutive good checks, and the streak length.

    A check is good if it passed and earned at least 80% of its task's maximum XP. Pending checks
    and unknown tasks neither extend nor break a streak. ``CODE`` uses the day's opening streak,
    ordered by end time; ``SPEC`` uses the day's longest streak, ordered by start time. Neither
    requires sorting a whole day in a single Spark task.
    """
    graded = materialize(grade_checks(checks, events, tasks, reading))
    streaks = (
        compute_opening_streaks(graded)
        if reading == Reading.CODE
        else _compute_longest_streaks(graded)
    )
    return streaks.where(F.col("run_length") >= min_run)


def grade_checks(
    checks: DataFrame,
    events: DataFrame,
    tasks: DataFrame,
    reading: Reading = Reading.CODE,
) -> DataFrame:
    """Return each completed check's date, sort key within the day (``turn``) and ``good`` flag."""
    completed = with_outcome(aggregate_stage_states(events, max_xp())).where(
        ~has_outcome(PENDING)
    )
    meets_xp_threshold = Ratio(F.col("xp"), F.greatest("max_xp", F.lit(0))).at_least(
        _GOOD_XP_SHARE
    )
    secs = F.col("end_secs" if reading == Reading.CODE else "start_secs")
    return (
        lookup(
            checks.join(completed, "check_id"),
            tasks.withColumnRenamed("title", "task"),
            ["task"],
        )
        .dropna(subset="check_date")
        .select(
            "check_date",
            F.struct(
                secs.isNull().alias("untimed"), secs.alias("secs"), "check_id"
            ).alias("turn"),
            (has_outcome(PASSED) & meets_xp_threshold).eqNullSafe(True).alias("good"),
        )
    )


def compute_opening_streaks(graded: DataFrame) -> DataFrame:
    """Count the consecutive good checks at the start of each day, omitting days with none."""
    first_bad = (
        graded.where("NOT good")
        .groupBy("check_date")
        .agg(F.min("turn").alias("first_bad"))
    )
    return (
        lookup(graded.where("good"), first_bad, ["check_date"], "left")
        .where("first_bad IS NULL OR turn < first_bad")
        .groupBy("check_date")
        .agg(F.count("*").alias("run_length"))
    )


def _compute_longest_streaks(graded: DataFrame) -> DataFrame:
    """Compute each day's longest streak of good checks.

    Uses gaps and islands: good checks with the same running count of bad checks form one streak.
    """
    sort_keys = ["check_date", "turn"]
    is_bad = (~F.col("good")).cast("long")
    return (
        with_running_totals(
            partition_by_range(graded, sort_keys), sort_keys, {"bad_before": is_bad}
        )
        .where("good")
        .groupBy("check_date", "bad_before")
        .count()
        .groupBy("check_date")
        .agg(F.max("count").alias("run_length"))
    )
