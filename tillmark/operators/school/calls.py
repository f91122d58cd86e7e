"""Validate batches of calls that record review and autotest events, as if applied sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.fields import FAILURE, START, STATUSES, SUCCESS
from tillmark.operators.admission import is_accepted, build_verdict
from tillmark.operators.ordering import (
    partition_by_range,
    with_row_number,
    with_previous_value,
    with_running_aggregate,
    with_running_totals,
)
from tillmark.operators.school.reviews import is_event, aggregate_stage_states
from tillmark.operators.skew import lookup, top_n_per_group, with_membership
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import AUTOTEST_CALLS, P2P, REVIEW_CALLS, TableSchema
from tillmark.scratch import materialize

# A peer has at most one open check per task and checking peer.
REVIEW_KEY = ("peer", "task", "checking_peer")

_ARRIVAL_ORDER = ["line_id"]


def _with_incomplete_flag(calls: DataFrame, schema: TableSchema) -> DataFrame:
    return calls.withColumn(
        "incomplete", F.expr(" OR ".join(f"{name} IS NULL" for name in schema.fields))
    )


def filter_checks_by_calls(calls: DataFrame, checks: DataFrame) -> DataFrame:
    """Keep checks that match a call's peer and task, since no others can affect validation."""
    return lookup(
        checks, calls.select("peer", "task").distinct(), ["peer", "task"], "left_semi"
    )


def find_open_reviews(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Return started but unfinished reviews, one row per check and checking peer."""
    review_events = lookup(events.where(is_event(P2P, *STATUSES)), checks, ["check_id"])
    starts = (
        review_events.where(F.col("status") == START)
        .select("check_id", *REVIEW_KEY)
        .dropna()
    )
    finished_ids = (
        review_events.where(F.col("status") != START).select("check_id").distinct()
    )
    return lookup(starts, finished_ids, ["check_id"], "left_anti").distinct()


def find_open_reviews_after_calls(
    checks: DataFrame, events: DataFrame, accepted: DataFrame | None
) -> DataFrame:
    """Return the reviews still open after the ``accepted`` review calls of earlier batches.

    As within a single batch, a finish closes all checks for its ``REVIEW_KEY``, including older
    ones, but none for another checking peer. Events that precede a check's opening are ignored.
    """
    if accepted is None:
        return find_open_reviews(checks, events)
    is_start = F.col("status") == START
    opening_events = accepted.where(is_start).select(
        "check_id", F.col("event_id").alias("opening_event")
    )
    relevant_events = lookup(
        events.join(accepted.where(~is_start), "event_id", "anti"),
        opening_events,
        ["check_id"],
        "left",
    ).where("opening_event IS NULL OR event_id >= opening_event")
    latest_closed = (
        accepted.where(~is_start)
        .groupBy(*REVIEW_KEY)
        .agg(F.max("check_id").alias("closed"))
    )
    return (
        lookup(
            find_open_reviews(checks, relevant_events),
            latest_closed,
            REVIEW_KEY,
            "left",
        )
        .where("closed IS NULL OR check_id > closed")
        .drop("closed")
    )


def validate_review_calls(
    calls: DataFrame,
    peers: DataFrame,
    open_reviews: DataFrame,
    last_check_id: int,
    last_event_id: int,
) -> DataFrame:
    """Assign each review call a ``verdict`` and, if accepted, a ``check_id`` and ``event_id``.

    A start opens a check unless one is already open, and a finish closes the open check, if any.
    Accepted or not, a start leaves its ``REVIEW_KEY`` open and a finish leaves it closed, so each
    verdict depends only on the previous call for that key and no iteration is needed.
    """
    nicknames = peers.select("nickname")
    stored_checks = open_reviews.groupBy(*REVIEW_KEY).agg(
        F.max("check_id").alias("stored_check")
    )
    calls = with_membership(calls, "peer", nicknames, "knows_peer")
    calls = with_membership(calls, "checking_peer", nicknames, "knows_checking_peer")
    calls = lookup(
        _with_incomplete_flag(calls, REVIEW_CALLS), stored_checks, REVIEW_KEY, "left"
    )

    is_start = F.col("status") == START
    is_incomplete = F.col("incomplete")
    peers_exist = F.col("knows_peer") & F.col("knows_checking_peer")
    partitioned = partition_by_range(
        calls.withColumn("leaves_open", F.when(peers_exist & ~is_incomplete, is_start)),
        _ARRIVAL_ORDER,
    )
    was_open = F.coalesce("left_open", F.isnotnull("stored_check"))
    verdict = build_verdict(
        incomplete=is_incomplete,
        unknown_peer=~peers_exist,
        already_open=is_start & was_open,
        not_open=~is_start & ~was_open,
    )
    validated_calls = materialize(
        with_previous_value(
            partitioned, REVIEW_KEY, "leaves_open", "left_open"
        ).withColumn("verdict", verdict)
    )

    opens_check = is_accepted() & is_start
    increments = {
        "new_checks": opens_check.cast("long"),
        "new_events": is_accepted().cast("long"),
    }
    numbered_calls = with_running_totals(
        validated_calls, _ARRIVAL_ORDER, increments
    ).withColumn(
        "opened_check", F.when(opens_check, F.col("new_checks") + last_check_id)
    )
    check_id = F.coalesce("opened_check", "opened_earlier", "stored_check")
    return with_previous_value(
        numbered_calls, REVIEW_KEY, "opened_check", "opened_earlier"
    ).select(
        "line_id",
        "verdict",
        F.when(is_accepted(), check_id).alias("check_id"),
        F.when(is_accepted(), F.col("new_events") + last_event_id).alias("event_id"),
        *REVIEW_CALLS.fields,
    )


def get_latest_passed_reviews(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest check per peer and task with a successful review and no failed review."""
    finish_events = lookup(
        events.where(is_event(P2P, SUCCESS, FAILURE)), checks, ["check_id"], "semi"
    )
    passed_reviews = aggregate_stage_states(finish_events).where(
        F.col("p2p_state") == SUCCESS
    )
    latest_first = [F.desc("check_date"), F.desc("end_secs"), F.desc("check_id")]
    latest_checks = top_n_per_group(
        checks.join(passed_reviews, "check_id"), ["peer", "task"], latest_first, 1
    )
    return latest_checks.select("peer", "task", "check_id")


def validate_autotest_calls(
    calls: DataFrame, passed_reviews: DataFrame, last_event_id: int
) -> DataFrame:
    """Assign each autotest call a ``verdict`` and, if accepted, a ``check_id`` and ``event_id``."""
    verdict = build_verdict(
        incomplete=F.col("incomplete"), no_passed_review=F.isnull("check_id")
    )
    validated_calls = lookup(
        _with_incomplete_flag(calls, AUTOTEST_CALLS),
        passed_reviews,
        ["peer", "task"],
        "left",
    ).withColumn("verdict", verdict)
    increments = {"new_events": is_accepted().cast("long")}
    return with_running_totals(
        partition_by_range(validated_calls, _ARRIVAL_ORDER), _ARRIVAL_ORDER, increments
    ).select(
        "line_id",
        "verdict",
        F.when(is_accepted(), F.col("check_id")).alias("check_id"),
        F.when(is_accepted(), F.col("new_events") + last_event_id).alias("event_id"),
        *AUTOTEST_CALLS.fields,
    )


def _build_pass_intervals(
    checks: DataFrame, events: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each successful review's validity interval, in line IDs, and ``standing`` sort key.

    A success is valid from the later of the lines that added it and its check, if either is new,
    until the check's first failure. The valid success with the highest sort key is the latest.
    """
    accepted_calls = reviews.where(is_accepted())
    finish_events = union_by_name(
        [
            events.where(is_event(P2P, SUCCESS, FAILURE)),
            accepted_calls.where(F.col("status") != START),
        ],
        fill_missing=True,
    ).select("check_id", "status", "event_secs", "line_id")
    failures = (
        finish_events.where(F.col("status") == FAILURE)
        .groupBy("check_id")
        .agg(
            F.min("line_id").alias("until"),
            F.bool_or(F.isnull("line_id")).alias("had_failed"),
        )
    )
    accepted_starts = accepted_calls.where(F.col("status") == START).withColumnRenamed(
        "line_id", "opened_at"
    )
    all_checks = union_by_name(
        [checks, accepted_starts.select(*checks.columns, "opened_at")],
        fill_missing=True,
    )
    eligible_checks = all_checks.join(failures, "check_id", "left").where(
        "had_failed IS NOT TRUE"
    )
    return lookup(
        finish_events.where(F.col("status") == SUCCESS), eligible_checks, ["check_id"]
    ).select(
        "peer",
        "task",
        F.greatest("line_id", "opened_at").alias("line_id"),
        "until",
        F.struct("check_date", "event_secs", "check_id").alias("standing"),
    )


def validate_autotest_calls_in_order(
    calls: DataFrame, checks: DataFrame, events: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Assign each call a ``verdict`` and ``check_id`` using stored rows and earlier ``reviews``.

    The latest success is a running maximum in line order. Only the few successes invalidated by a
    second reviewer's failure need a range join to the calls within their validity interval.
    """
    keys = ["peer", "task"]
    pass_intervals = materialize(_build_pass_intervals(checks, events, reviews))
    invalidated_passes = pass_intervals.dropna(subset="until").withColumnRenamed(
        "line_id", "since"
    )
    interval_matches = (
        lookup(calls, invalidated_passes, keys)
        .where("(since IS NULL OR since < line_id) AND line_id < until")
        .groupBy("line_id")
        .agg(F.max("standing").alias("meanwhile"))
    )
    open_ended_passes = pass_intervals.where("until IS NULL")
    timeline = union_by_name(
        [_with_incomplete_flag(calls, AUTOTEST_CALLS), open_ended_passes],
        fill_missing=True,
    )
    latest_check_id = F.greatest("lasting", "meanwhile")["check_id"]
    verdict = build_verdict(
        incomplete=F.col("incomplete"), no_passed_review=F.isnull(latest_check_id)
    )
    return (
        with_running_aggregate(
            partition_by_range(timeline, [*_ARRIVAL_ORDER, *keys]),
            keys,
            F.max,
            F.col("standing"),
            "lasting",
        )
        .dropna(subset="incomplete")
        .join(interval_matches, "line_id", "left")
        .withColumn("verdict", verdict)
        .withColumn("check_id", F.when(is_accepted(), latest_check_id))
        .select("line_id", "verdict", "check_id", *AUTOTEST_CALLS.fields)
    )


def with_event_ids(feeds: Sequence[DataFrame], last_event_id: int) -> list[DataFrame]:
    """Return each feed with event IDs assigned to accepted calls in line order across all feeds."""
    labelled = (df.withColumn("feed", F.lit(index)) for index, df in enumerate(feeds))
    calls = materialize(union_by_name(labelled, fill_missing=True).drop("event_id"))
    numbered_calls = with_row_number(
        calls.where(is_accepted()), _ARRIVAL_ORDER, "event_id", last_event_id
    )
    calls = union_by_name(
        [numbered_calls, calls.where(~is_accepted())], fill_missing=True
    )
    return [
        calls.where(F.col("feed") == index).select(
            *df.drop("event_id").columns, "event_id"
        )
        for index, df in enumerate(feeds)
    ]


def build_new_checks(validated_calls: DataFrame) -> DataFrame:
    """Build the check rows to append for accepted review starts."""
    accepted_starts = validated_calls.where(is_accepted() & (F.col("status") == START))
    return accepted_starts.select("check_id", "peer", "task", "check_date")


def build_new_events(validated_calls: DataFrame, stage: str) -> DataFrame:
    """Build the event rows to append for accepted calls in the given stage."""
    checking_peer = (
        F.col("checking_peer") if stage == P2P else F.lit(None).cast("string")
    )
    return validated_calls.where(is_accepted()).select(
        "event_id",
        "check_id",
        F.lit(stage).alias("stage"),
        checking_peer.alias("checking_peer"),
        "status",
        "event_secs",
        F.lit(None).cast("long").alias("xp_amount"),
    )
