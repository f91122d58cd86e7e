"""The points ledger shared by batch and streaming jobs. Each review start is paid exactly once.

The ledger combines stored transfers with a join of review starts to checks. The join is maintained
incrementally: new starts are joined to all checks, and new checks to previously processed starts.
``ledger_starts`` tracks the starts already processed, from either stored events or a stream.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ordering import get_max_id
from tillmark.operators.school import calls, points
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import P2P
from tillmark.scratch import materialize
from tillmark.sources.tables import Append, Change, Replace, Upsert
from tillmark.sources.warehouse import Warehouse

LEDGER, LEDGER_STARTS = "ledger", "ledger_starts"
_LEDGER_INPUTS = ("peer_links", "checks")


class Settlement:
    """Pending ledger entries and the ``changes`` that apply them.

    Review starts come from ``streamed`` events if given, and otherwise from the stored events and
    the review calls ``recorded`` in the same commit. Pairs without a stored link get ids above the
    maximum link id, so the ledger is rebuilt when new links arrive.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        streamed: DataFrame | None = None,
        recorded: DataFrame | None = None,
    ):
        self._tables = warehouse
        self._is_streamed = streamed is not None
        self._recorded = recorded
        appended_dfs = (
            None if self._is_streamed else warehouse.appended_since(LEDGER_STARTS)
        )
        self._keeps_starts = LEDGER_STARTS in warehouse and bool(
            streamed or appended_dfs
        )
        changed_inputs = warehouse.grown_since(LEDGER)
        self._keeps_ledger = (
            self._keeps_starts
            and changed_inputs is not None
            and "peer_links" not in changed_inputs
        )

        new_events_df = appended_dfs and appended_dfs["check_events"]
        events_df = streamed or new_events_df or warehouse.or_empty("check_events")
        starts_df = points.get_review_starts(events_df).withColumn(
            "streamed", F.lit(self._is_streamed)
        )
        if self._keeps_starts:
            processed_df = warehouse.matching(
                LEDGER_STARTS, starts_df.select(*points.START_KEY)
            )
            starts_df = starts_df.join(processed_df, points.START_KEY, "left_anti")
        elif LEDGER_STARTS in warehouse:
            processed_df = warehouse[LEDGER_STARTS].where("streamed")
            starts_df = starts_df.join(
                processed_df, points.START_KEY, "left_anti"
            ).unionByName(processed_df)
        self._starts = (
            materialize(starts_df.distinct()) if self._is_streamed else starts_df
        )

    def _transfers(self) -> DataFrame:
        """Return the stored transfers not yet applied to the ledger."""
        links_df = self._tables.or_empty("peer_links")
        return points.get_ledger_entries(links_df).where(F.lit(not self._keeps_ledger))

    def _payments(self) -> DataFrame:
        warehouse = self._tables
        if self._keeps_ledger:
            new_checks_df = warehouse.appended_since(LEDGER)["checks"]
            join_inputs = [
                (
                    self._starts,
                    warehouse.matching("checks", self._starts.select("check_id")),
                ),
                (
                    warehouse.matching(LEDGER_STARTS, new_checks_df.select("check_id")),
                    new_checks_df,
                ),
            ]
        else:
            processed_dfs = [warehouse[LEDGER_STARTS]] if self._keeps_starts else []
            join_inputs = [
                (
                    union_by_name([self._starts, *processed_dfs]),
                    warehouse.or_empty("checks"),
                )
            ]
        payment_dfs = [
            points.build_payments(starts_df, checks_df)
            for starts_df, checks_df in join_inputs
        ]
        return union_by_name(
            [*payment_dfs, build_call_payments(self._recorded)]
            if self._recorded
            else payment_dfs
        )

    def entries(self) -> DataFrame:
        """Return settled and pending transfers without writing. A pair may have multiple rows."""
        opening_df = self._tables[LEDGER] if self._keeps_ledger else self._transfers()
        entry_dfs = opening_df, self._payments()
        return union_by_name(
            df.select(*points.PAIR_KEY, "points_amount") for df in entry_dfs
        )

    @cached_property
    def _numbered(self) -> tuple[DataFrame, int]:
        totals_df = points.aggregate_pair_totals(self._transfers(), self._payments())
        if not self._keeps_ledger:
            last_link_id = get_max_id(self._tables.or_empty("peer_links"), "link_id")
            return points.build_ledger_upserts(None, totals_df, last_link_id)
        totals_df = materialize(totals_df)
        existing_df = self._tables.matching(LEDGER, totals_df.select(*points.PAIR_KEY))
        return points.build_ledger_upserts(
            existing_df, totals_df, self._tables.note_on(LEDGER)
        )

    @property
    def rows(self) -> DataFrame:
        """The ledger rows to be written, with their new totals and their ``action``."""
        return self._numbered[0]

    def changes(self) -> dict[str, Change]:
        starts_df, (upserts_df, last_link_id) = self._starts, self._numbered
        if self._recorded:
            starts_df = starts_df.unionByName(
                _extract_review_starts(self._recorded), allowMissingColumns=True
            )
        return {
            LEDGER: (Upsert if self._keeps_ledger else Replace)(
                upserts_df.drop("action"),
                points.PAIR_KEY,
                follows=_LEDGER_INPUTS,
                note=last_link_id,
            ),
            LEDGER_STARTS: (Append if self._keeps_starts else Replace)(
                starts_df,
                ["check_id"],
                follows=[] if self._is_streamed else ["check_events"],
            ),
        }


def _extract_review_starts(validated_df: DataFrame) -> DataFrame:
    return points.get_review_starts(calls.build_new_events(validated_df, P2P))


def build_call_payments(validated_df: DataFrame) -> DataFrame:
    """Build ledger entries for the accepted review starts in the validated calls."""
    return points.build_payments(
        _extract_review_starts(validated_df), calls.build_new_checks(validated_df)
    )


def settle_ledger(warehouse: Warehouse) -> DataFrame:
    """Merge stored transfers and review starts into the ``ledger`` table; return the rows written.

    This is idempotent: each start is paid once, even if a stream has also processed it. A start
    with a late-arriving check is paid on the first run after the check arrives.
    """
    settlement = Settlement(warehouse)
    warehouse.commit(settlement.changes())
    return settlement.rows


def get_current_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the transfers used for reporting. A pair may have multiple rows.

    Once a batch or streaming job has created the ledger, this returns the ledger plus any pending
    entries. Until then it returns only the stored transfers.
    """
    if LEDGER in warehouse:
        return Settlement(warehouse).entries()
    return points.get_ledger_entries(warehouse["peer_links"])
