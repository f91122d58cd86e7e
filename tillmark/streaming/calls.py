"""Streaming write path for school calls: open and close checks and post payments to the ledger.

The state for each (peer, task) key consists of its checks and accepted review calls. It is stored
in the ``call_state`` table, bucketed by that key, rather than in the streaming checkpoint: it must
be committed atomically with the checks and include writes made by batch jobs between micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators.admission import MALFORMED, is_accepted
from tillmark.operators.school import calls, points
from tillmark.operators.school.reviews import review_outcomes
from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.plans.batches import Batch
from tillmark.plans.intake import (
    AUTOTEST_CALL_LOG,
    REVIEW_CALL_LOG,
    build_call_log_changes,
)
from tillmark.plans.ledger import Settlement
from tillmark.schemas import AUTOTEST, AUTOTEST_CALLS, P2P, REVIEW_CALLS, TableSchema
from tillmark.scratch import materialize
from tillmark.session import map_concurrently, run_concurrently
from tillmark.sources.feeds import filter_lines_by_feed, parse_feed, well_formed
from tillmark.sources.tables import Append, Change, Replace
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import start

CALL_STATE = "call_state"

_CALL_KEY = ["peer", "task"]
_CALL_LOG_SCHEMAS = {REVIEW_CALL_LOG: REVIEW_CALLS, AUTOTEST_CALL_LOG: AUTOTEST_CALLS}
_ID_COLUMNS = {"checks": "check_id", "check_events": "event_id"}


class _CallState:
    """The ``call_state`` table plus rows appended to its source tables since its last write."""

    def __init__(self, tables: Warehouse):
        self._tables = tables
        unprocessed = tables.appended_since(CALL_STATE)
        self._is_kept = unprocessed is not None
        if not self._is_kept:
            unprocessed = {name: tables.or_empty(name) for name in _ID_COLUMNS}
            unprocessed[REVIEW_CALL_LOG] = tables.get(REVIEW_CALL_LOG)
        self._unseen = self._entries(
            unprocessed["checks"], unprocessed.get(REVIEW_CALL_LOG)
        )
        self._highest = dict(tables.note_on(CALL_STATE)) if self._is_kept else {}
        self._note_ids(unprocessed)

    @staticmethod
    def _entries(checks: DataFrame, validated_calls: DataFrame | None) -> DataFrame:
        """Build one state row per check (with a null ``event_id``) and one per accepted call."""
        null_cols = (
            "string(NULL) AS checking_peer",
            "string(NULL) AS status",
            "bigint(NULL) event_id",
        )
        entries = checks.selectExpr("*", *null_cols)
        if validated_calls is None:
            return entries
        return entries.union(
            validated_calls.where(is_accepted()).select(*entries.columns)
        )

    def _note_ids(self, new_rows: dict[str, DataFrame]) -> None:
        for name, column in _ID_COLUMNS.items():
            max_id = F.greatest(
                F.max(column), F.lit(self._highest.get(name)).cast("long")
            )
            self._highest[name] = new_rows[name].agg(max_id).first()[0]

    def last_id(self, table: str) -> int:
        return self._highest[table] or 0

    def of(self, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the checks and accepted review calls for the given (peer, task) keys."""
        matches = [calls.filter_checks_by_calls(keys, self._unseen)]
        if self._is_kept:
            matches.append(self._tables.matching(CALL_STATE, keys))
        entries = materialize(union_by_name(matches))
        checks = entries.where("event_id IS NULL").drop(
            "checking_peer", "status", "event_id"
        )
        return checks, entries.where("event_id IS NOT NULL")

    def after(
        self, new_rows: dict[str, DataFrame], validated_calls: DataFrame
    ) -> Change:
        self._note_ids(new_rows)
        entries = self._unseen.unionByName(
            self._entries(new_rows["checks"], validated_calls)
        )
        return (Append if self._is_kept else Replace)(
            entries,
            _CALL_KEY,
            follows=[*_ID_COLUMNS, REVIEW_CALL_LOG],
            note=self._highest,
        )


def _build_call_changes(tables: Warehouse, lines: DataFrame) -> dict[str, Change]:
    def parse_calls(log_and_schema: tuple[str, TableSchema]) -> tuple[Batch, DataFrame]:
        log, schema = log_and_schema
        batch = Batch(tables, log, filter_lines_by_feed(lines, schema.name).distinct())
        return batch, materialize(parse_feed(batch.fresh, schema))

    def read_check_events(checks: DataFrame) -> DataFrame:
        return tables.matching("check_events", checks.select("check_id"))

    batches, parsed = zip(
        *map_concurrently(tables.spark, parse_calls, _CALL_LOG_SCHEMAS.items()),
        strict=True
    )
    if all(batch.is_applied for batch in batches):
        return Settlement(tables).changes()
    reviews, autotests = map(well_formed, parsed, _CALL_LOG_SCHEMAS.values())
    state = _CallState(tables)
    checks, earlier_calls = state.of(
        reviews.select(*_CALL_KEY).union(autotests.select(*_CALL_KEY))
    )
    nicknames = reviews.select(
        F.explode(F.array("peer", "checking_peer")).alias("nickname")
    )
    events, peers = map_concurrently(
        tables.spark,
        materialize,
        [read_check_events(checks), tables.matching("peers", nicknames)],
    )

    open_reviews = calls.find_open_reviews_after_calls(checks, events, earlier_calls)
    reviews = calls.validate_review_calls(
        reviews, peers, open_reviews, state.last_id("checks"), 0
    )
    reviews = materialize(reviews)
    events = events.unionByName(read_check_events(calls.build_new_checks(reviews)))
    autotests = calls.validate_autotest_calls_in_order(
        autotests, checks, events, reviews
    )
    reviews, autotests = calls.with_event_ids(
        [reviews, autotests], state.last_id("check_events")
    )

    new_rows = {
        "checks": calls.build_new_checks(reviews),
        "check_events": calls.build_new_events(reviews, P2P).union(
            calls.build_new_events(autotests, AUTOTEST)
        ),
    }
    settlement = Settlement(tables, recorded=reviews)
    state_change, reviews_with_totals = run_concurrently(
        tables.spark,
        lambda: state.after(new_rows, reviews),
        lambda: points.with_running_pair_totals(reviews, settlement.rows),
    )
    changes = {name: Append(df) for name, df in new_rows.items()} | {
        CALL_STATE: state_change
    }
    for log_args in zip(
        batches,
        _CALL_LOG_SCHEMAS.values(),
        parsed,
        (reviews_with_totals, autotests),
        strict=True,
    ):
        changes |= build_call_log_changes(*log_args)
    return changes | settlement.changes()


def record_calls(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply review and autotest calls from a stream of lines that arrive in ID order.

    Checks, events, the ledger, both call logs and the quarantine are updated in one commit per
    micro-batch, and the results do not depend on batch boundaries. Lines already applied by this
    stream or by a batch job are skipped.
    """
    call_lines = filter_lines_by_feed(
        lines, *(schema.name for schema in _CALL_LOG_SCHEMAS.values())
    )
    lookup_tables = ["peers", *_ID_COLUMNS]
    return start(
        call_lines, warehouse, "school_calls", _build_call_changes, every, lookup_tables
    )


def get_call_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the verdict, check, payment and check outcome of every well-formed logged call."""
    logged_calls = union_by_name(
        warehouse[log].select("line_id", "feed", "verdict", "check_id", "points_amount")
        for log in _CALL_LOG_SCHEMAS
    ).where(F.col("verdict") != MALFORMED)
    check_ids = logged_calls.select("check_id")
    outcomes = review_outcomes(
        *(warehouse.matching(name, check_ids) for name in _ID_COLUMNS)
    )
    return lookup(logged_calls, outcomes, ["check_id"], "left").select(
        *logged_calls.columns, "outcome"
    )
