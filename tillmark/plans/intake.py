"""Ingest and validate the school's review calls, autotest calls and XP claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.admission import MALFORMED, is_accepted
from tillmark.operators.ordering import get_max_id
from tillmark.operators.school import calls, experience, points
from tillmark.operators.school.reviews import review_outcomes
from tillmark.plans.batches import Batch
from tillmark.plans.ledger import LEDGER, Settlement, build_call_payments, settle_ledger
from tillmark.schemas import (
    AUTOTEST,
    AUTOTEST_CALLS,
    P2P,
    REVIEW_CALLS,
    XP,
    TableSchema,
)
from tillmark.scratch import in_own_scope, materialize, materialize_with_metric
from tillmark.session import run_concurrently
from tillmark.sources.feeds import filter_lines_by_feed, parse_feed, well_formed
from tillmark.sources.tables import Append, Change, Replace
from tillmark.sources.warehouse import Warehouse

XP_TABLE, XP_QUARANTINE = "xp", "xp_quarantine"
REVIEW_CALL_LOG = "review_call_log"
AUTOTEST_CALL_LOG = "autotest_call_log"
CLAIM_KEY = ["event_id"]


class RejectedClaimsError(ValueError):
    """Raised when strict validation rejects one or more XP claims."""


def build_call_log_changes(
    batch: Batch, schema: TableSchema, parsed_df: DataFrame, validated_df: DataFrame
) -> dict[str, Change]:
    """Build the changes that log each call's outcome and quarantine the batch's rejected calls."""
    detail_cols = ["check_id", "event_id", "points_amount"]
    if "points_amount" not in validated_df.columns:
        validated_df = validated_df.withColumn(
            "points_amount", F.lit(None).cast("long")
        )
    verdicts_df = parsed_df.join(
        validated_df.select("line_id", "verdict", *detail_cols), "line_id", "left"
    )
    return batch.records(
        verdicts_df.fillna({"verdict": MALFORMED}), [*detail_cols, *schema.fields]
    )


def _get_well_formed_outcomes(batch: Batch) -> DataFrame:
    return batch.outcomes().where(F.col("verdict") != MALFORMED).drop("points_amount")


@in_own_scope
def record_review_calls(
    warehouse: Warehouse, lines: DataFrame, pay: bool = False
) -> DataFrame:
    """Apply the new ``p2p_calls`` in ``lines`` in order; return all well-formed calls' outcomes.

    Accepted review starts create checks, and every accepted call creates an event. With ``pay``,
    the ledger is settled in the same commit. Rejected and malformed calls are quarantined.
    """
    batch = Batch(
        warehouse, REVIEW_CALL_LOG, filter_lines_by_feed(lines, REVIEW_CALLS.name)
    )
    if not batch.is_applied:
        checks_df = warehouse.or_empty("checks")
        events_df = warehouse.or_empty("check_events")
        parsed_df, *max_ids = run_concurrently(
            warehouse.spark,
            lambda: materialize(parse_feed(batch.fresh, REVIEW_CALLS)),
            lambda: get_max_id(checks_df, "check_id"),
            lambda: get_max_id(events_df, "event_id"),
        )
        well_formed_df = well_formed(parsed_df, REVIEW_CALLS)
        log_df = warehouse.get(REVIEW_CALL_LOG)
        prior_calls_df = log_df and calls.filter_checks_by_calls(
            well_formed_df, log_df.where(is_accepted())
        )
        open_reviews_df = calls.find_open_reviews_after_calls(
            calls.filter_checks_by_calls(well_formed_df, checks_df),
            events_df,
            prior_calls_df,
        )
        validated_df = materialize(
            calls.validate_review_calls(
                well_formed_df, warehouse["peers"], open_reviews_df, *max_ids
            )
        )
        changes = {
            "checks": Append(calls.build_new_checks(validated_df)),
            "check_events": Append(calls.build_new_events(validated_df, P2P)),
        }
        if pay:
            changes |= Settlement(warehouse, recorded=validated_df).changes()
        warehouse.commit(
            changes
            | build_call_log_changes(batch, REVIEW_CALLS, parsed_df, validated_df)
        )
    elif pay:
        settle_ledger(warehouse)
    return _get_well_formed_outcomes(batch)


def ingest_reviews(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Record review calls and settle the ledger; return every peer's balance before and after."""
    outcomes_df = record_review_calls(warehouse, lines, pay=True)
    return points.statement(warehouse[LEDGER], build_call_payments(outcomes_df))


@in_own_scope
def record_autotest_calls(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Apply the new ``autotest_calls`` in ``lines``; return all well-formed calls' outcomes.

    Each accepted call adds an event to the latest check that passed review for its peer and task.
    """
    batch = Batch(
        warehouse, AUTOTEST_CALL_LOG, filter_lines_by_feed(lines, AUTOTEST_CALLS.name)
    )
    if not batch.is_applied:
        checks_df = warehouse.or_empty("checks")
        events_df = warehouse.or_empty("check_events")
        parsed_df = materialize(parse_feed(batch.fresh, AUTOTEST_CALLS))
        well_formed_df = well_formed(parsed_df, AUTOTEST_CALLS)
        passed_df = calls.get_latest_passed_reviews(
            calls.filter_checks_by_calls(well_formed_df, checks_df), events_df
        )
        validated_df = materialize(
            calls.validate_autotest_calls(
                well_formed_df, passed_df, get_max_id(events_df, "event_id")
            )
        )
        changes = {
            "check_events": Append(calls.build_new_events(validated_df, AUTOTEST))
        }
        warehouse.commit(
            changes
            | build_call_log_changes(batch, AUTOTEST_CALLS, parsed_df, validated_df)
        )
    return _get_well_formed_outcomes(batch)


def _read_unvalidated_claims(warehouse: Warehouse) -> DataFrame:
    claims_df = experience.get_xp_claims(warehouse["check_events"])
    for validated_df in filter(None, map(warehouse.get, (XP_TABLE, XP_QUARANTINE))):
        claims_df = claims_df.join(validated_df, CLAIM_KEY, "left_anti")
    return claims_df


def validate_xp_claims(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write valid XP claims to ``xp`` and the rest to ``xp_quarantine``; return all verdicts.

    Every claim, stored or streamed, is revalidated against its check's current outcome. With
    ``strict``, any rejection raises ``RejectedClaimsError`` and nothing is committed.
    """
    claims_df = _read_unvalidated_claims(warehouse)
    for prior_claims_df in filter(None, map(warehouse.get, (XP_TABLE, XP_QUARANTINE))):
        claims_df = claims_df.unionByName(prior_claims_df.drop("verdict"))
    outcomes_df = review_outcomes(warehouse["checks"], warehouse["check_events"])
    verdicts_df = experience.with_xp_verdict(claims_df, outcomes_df, warehouse["tasks"])
    validated_df, rejected_count = materialize_with_metric(
        verdicts_df, F.count_if(~is_accepted())
    )
    if strict and rejected_count:
        raise RejectedClaimsError(f"{rejected_count} XP claims were refused")
    outputs = zip(
        (XP_TABLE, XP_QUARANTINE),
        experience.split_claims_by_verdict(validated_df),
        strict=True,
    )
    warehouse.commit(
        {name: Replace(df, CLAIM_KEY, note="validated") for name, df in outputs}
    )
    return validated_df


def get_effective_claims(warehouse: Warehouse) -> DataFrame | None:
    """Return the XP claims for reporting, or None if none are validated and all stored ones apply.

    A claim is included if its latest batch or streaming validation accepted it. Until the first
    batch validation, stored claims that the stream has not validated are also included.
    """
    accepted_df = warehouse.get(XP_TABLE)
    if accepted_df is None or warehouse.note_on(XP_TABLE):
        return accepted_df
    return accepted_df.unionByName(_read_unvalidated_claims(warehouse))


def get_effective_events(warehouse: Warehouse) -> DataFrame:
    """Return the stored events, replacing XP claims with those from ``get_effective_claims``."""
    events_df = warehouse["check_events"]
    claims_df = get_effective_claims(warehouse)
    if claims_df is None:
        return events_df
    non_xp_df = events_df.where(F.col("stage") != XP)
    return non_xp_df.unionByName(
        claims_df.withColumn("stage", F.lit(XP)), allowMissingColumns=True
    )
