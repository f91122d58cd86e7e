"""Streaming queries that incrementally update the school tables.

None of these queries uses a watermark: late events are always processed, so results do not depend
on arrival order or batch boundaries. Each micro-batch reads and rewrites only the table buckets
that contain its keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators.school import attendance, experience, reviews
from tillmark.plans.intake import CLAIM_KEY, XP_QUARANTINE, XP_TABLE
from tillmark.plans.ledger import LEDGER, Settlement
from tillmark.scratch import materialize
from tillmark.sources.tables import Append, Change, Upsert
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import start

LIVE_OUTCOMES = "live_outcomes"
LIVE_PRESENCE = "live_presence"


def keep_ledger(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Post one point to ``ledger`` for each incoming review start not already counted."""

    def process_batch(tables: Warehouse, batch: DataFrame) -> dict[str, Change]:
        return Settlement(tables, streamed=batch).changes()

    return start(events, warehouse, LEDGER, process_batch, every, ["checks"])


def gate_xp(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Route each XP claim to ``xp`` or ``xp_quarantine`` based on the stored checks and events.

    If a claim was validated before, the new verdict replaces the previous one.
    """
    lookup_tables = ["checks", "check_events"]
    verdict_tables = (XP_TABLE, XP_QUARANTINE)

    def process_batch(tables: Warehouse, batch: DataFrame) -> dict[str, Change]:
        claims = materialize(batch.distinct())
        lookup_dfs = (
            tables.matching(name, claims.select("check_id")) for name in lookup_tables
        )
        outcomes = reviews.review_outcomes(*lookup_dfs)
        validated = materialize(
            experience.with_xp_verdict(claims, outcomes, tables["tasks"])
        )
        outputs = dict(
            zip(
                verdict_tables,
                experience.split_claims_by_verdict(validated),
                strict=True,
            )
        )
        claim_keys = claims.select(*CLAIM_KEY)
        if all(
            name not in tables or tables.matching(name, claim_keys).isEmpty()
            for name in outputs
        ):
            return {name: Append(df, CLAIM_KEY) for name, df in outputs.items()}
        return {
            name: Upsert(df, CLAIM_KEY, removed=claim_keys, note=tables.note_on(name))
            for name, df in outputs.items()
        }

    return start(
        experience.get_xp_claims(events),
        warehouse,
        "xp_gate",
        process_batch,
        every,
        lookup_tables,
    )


def keep_outcomes(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each stored check's stage states and outcome in ``live_outcomes``."""

    def process_batch(tables: Warehouse, states: DataFrame) -> dict[str, Upsert]:
        states = materialize(states)
        checks = tables.matching("checks", states.select("check_id"))
        changed = reviews.with_outcome(checks.join(states, "check_id"))
        return {LIVE_OUTCOMES: Upsert(changed, ["check_id"])}

    states = reviews.aggregate_stage_states(reviews.filter_stage_events(events))
    return start(states, warehouse, LIVE_OUTCOMES, process_batch, every, ["checks"])


def keep_presence(
    swipes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each peer's daily time on campus and presence status in ``live_presence``."""

    def process_batch(_: Warehouse, daily_presence: DataFrame) -> dict[str, Upsert]:
        return {LIVE_PRESENCE: Upsert(daily_presence, attendance.PEER_DAY_KEY)}

    return start(
        attendance.compute_daily_presence(swipes),
        warehouse,
        LIVE_PRESENCE,
        process_batch,
        every,
    )
