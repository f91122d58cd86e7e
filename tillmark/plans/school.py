"""School reports, run individually or as a batch."""

import inspect
from collections.abc import Mapping, Sequence
from datetime import date, time, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.school import (
    attendance,
    curriculum,
    experience,
    points,
    reviews,
    social,
)
from tillmark.operators.school.routes import task_routes
from tillmark.operators.school.scorecard import peer_scorecard
from tillmark.operators.school.sessions import (
    DEFAULT_SESSION_GAP_SECS,
    campus_sessions,
    get_timestamped_swipes,
)
from tillmark.operators.stacking import union_by_name
from tillmark.plans import intake
from tillmark.plans.ledger import get_current_ledger, settle_ledger
from tillmark.plans.loading import load
from tillmark.reading import Reading
from tillmark.schemas import SCHOOL_FEEDS
from tillmark.scratch import in_own_scope, materialize
from tillmark.session import map_concurrently
from tillmark.sources.ordered import read_in_order
from tillmark.sources.tables import Replace
from tillmark.sources.warehouse import Warehouse


class SchoolReports:
    """Reports over one snapshot of the school tables, with one public method per report.

    ``today`` replaces the system date, so a report can be rerun for any day. ``outcomes``,
    ``xp_totals`` and ``ledger`` can be precomputed and shared between reports.

    Points come from ``get_current_ledger`` and XP from ``intake.get_effective_claims``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        today: date | None = None,
        outcomes: DataFrame | None = None,
        xp_totals: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ):
        self._tables, self._today = warehouse, today
        self._known_outcomes = outcomes
        self._known_totals = xp_totals
        self._known_ledger = ledger

    def _events(self) -> DataFrame:
        return intake.get_effective_events(self._tables)

    def _checks_and_events(self) -> tuple[DataFrame, DataFrame]:
        return self._tables["checks"], self._events()

    def _ledger(self) -> DataFrame:
        return self._known_ledger or get_current_ledger(self._tables)

    def review_outcomes(self) -> DataFrame:
        """Return the outcome of each check: passed, failed or pending."""
        return self._known_outcomes or reviews.review_outcomes(
            *self._checks_and_events()
        )

    def review_success_rate(self) -> DataFrame:
        """Return the success and failure percentages for both ``Reading`` modes."""
        return reviews.compute_success_rate(*self._checks_and_events())

    def top_task_per_day(self) -> DataFrame:
        """Return the most frequently checked task for each day."""
        return reviews.top_task_per_day(self._tables["checks"])

    def last_review_duration(self) -> DataFrame:
        """Return the duration of the most recently finished review."""
        return reviews.last_review_duration(self._events())

    def birthday_reviews(self) -> DataFrame:
        """Return the percentages of peers who passed and who failed a check on their birthday."""
        return reviews.birthday_reviews(
            self._tables["peers"], *self._checks_and_events()
        )

    def lucky_days(self, min_run: int, reading: Reading = Reading.CODE) -> DataFrame:
        """Return days with at least ``min_run`` consecutive successful checks."""
        tasks = self._tables["tasks"]
        return reviews.lucky_days(
            *self._checks_and_events(), tasks, min_run, Reading(reading)
        )

    def passed_tasks_xp(self) -> DataFrame:
        """Return the XP claimed for each passed check."""
        claims = experience.get_xp_claims(self._events())
        return experience.passed_tasks_xp(self.review_outcomes(), claims)

    def total_xp(self) -> DataFrame:
        """Return each peer's total XP, counting the best result per task."""
        checks, events = self._checks_and_events()
        return self._known_totals or experience.total_xp(
            checks, experience.get_xp_claims(events)
        )

    def max_xp_peer(self) -> DataFrame:
        """Return the peer with the most XP."""
        return experience.max_xp_peer(self.total_xp())

    def block_completers(
        self, block: str, reading: Reading = Reading.CODE
    ) -> DataFrame:
        """Return peers who passed the block's final task (``CODE``) or all its tasks (``SPEC``)."""
        is_code = Reading(reading) == Reading.CODE
        report = (
            curriculum.closing_task_passes if is_code else curriculum.block_completers
        )
        return report(self.review_outcomes(), self._tables["tasks"], block)

    def block_overlap(self, block1: str, block2: str) -> DataFrame:
        """Return the percentages of peers who started only one of two blocks, both or neither."""
        peers = self._tables["peers"]
        checks = self._tables["checks"]
        return curriculum.block_overlap(peers, checks, block1, block2)

    def passed_two_not_third(self, first: str, second: str, third: str) -> DataFrame:
        """Return peers who passed the tasks titled ``first`` and ``second`` but not ``third``."""
        peers = self._tables["peers"]
        outcomes = self.review_outcomes()
        return curriculum.passed_two_not_third(peers, outcomes, first, second, third)

    def most_tasks_peer(self) -> DataFrame:
        """Return the peer who completed the most tasks."""
        return curriculum.most_tasks_peer(self.review_outcomes())

    def task_depth(self, task: str | None = None) -> DataFrame:
        """Return the number of transitive prerequisites for each task, or only for ``task``."""
        return curriculum.task_depth(self._tables["tasks"], task)

    def task_prerequisite_gaps(self) -> DataFrame:
        """Return tasks that peers attempted before passing all prerequisites."""
        return curriculum.find_prerequisite_gaps(
            self.review_outcomes(), self._tables["tasks"]
        )

    def task_funnel(self) -> DataFrame:
        """Return how many peers unlocked, attempted and passed each task, and the effort to pass."""
        peers = self._tables["peers"]
        tasks = self._tables["tasks"]
        return curriculum.task_funnel(self.review_outcomes(), peers, tasks)

    def task_routes(self, goals: Sequence[str] | None = None) -> DataFrame:
        """Return each peer's remaining path to each of ``goals``, or to every leaf task."""
        peers = self._tables["peers"]
        tasks = self._tables["tasks"]
        return task_routes(self.review_outcomes(), peers, tasks, goals)

    def points_signed(self) -> DataFrame:
        """Return point transfers per peer pair, with the sign showing who received more."""
        return points.build_signed_ledger(self._ledger())

    def points_balance(self, from_signed: bool = False) -> DataFrame:
        """Return points earned minus points paid, from the transfers or the signed ledger."""
        ledger = (
            points.compute_net_transfers(self.points_signed())
            if from_signed
            else self._ledger()
        )
        return points.compute_balances(ledger)

    def recommended_reviewer(self) -> DataFrame:
        """Return the reviewer most often recommended by each peer's friends."""
        return social.find_recommended_reviewers(self._tables["peer_links"])

    def most_friends(self, count: int) -> DataFrame:
        """Return the ``count`` peers with the most friends."""
        return social.most_friends(
            self._tables["peers"], self._tables["peer_links"], count
        )

    def friend_circles(self) -> DataFrame:
        """Return the connected components of the friendship graph."""
        return social.friend_circles(self._tables["peers"], self._tables["peer_links"])

    def reviewer_influence(self, iterations: int = 20) -> DataFrame:
        """Return each peer's PageRank in the recommendation graph after ``iterations`` rounds."""
        peers = self._tables["peers"]
        links = self._tables["peer_links"]
        return social.reviewer_influence(peers, links, iterations)

    def stayed_all_day(self) -> DataFrame:
        """Return peers who came to campus today and did not leave during their visit."""
        return attendance.stayed_all_day(self._tables["time_tracking"], self._today)

    def longest_presence(self) -> DataFrame:
        """Return the peer who spent the most time on campus today."""
        return attendance.longest_presence(self._tables["time_tracking"], self._today)

    def last_arrival(self) -> DataFrame:
        """Return the peer who entered last today."""
        return attendance.last_arrival(self._tables["time_tracking"], self._today)

    def early_arrivers(self, before: time | str, min_entries: int) -> DataFrame:
        """Return peers with at least ``min_entries`` entries before the given time of day."""
        cutoff = time.fromisoformat(str(before))
        cutoff_secs = cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second
        return attendance.early_arrivers(
            self._tables["time_tracking"], cutoff_secs, min_entries
        )

    def frequent_leavers(self, days: int, allowed_exits: int) -> DataFrame:
        """Return peers with more than ``allowed_exits`` exits in the ``days`` days ending today."""
        swipes = self._tables["time_tracking"]
        return attendance.frequent_leavers(swipes, self._today, days, allowed_exits)

    def long_absences(self, minutes: int) -> DataFrame:
        """Return peers who were away for more than ``minutes`` during yesterday's visit."""
        yesterday = self._today - timedelta(days=1)
        return attendance.long_absences(
            self._tables["time_tracking"], yesterday, minutes
        )

    def early_entries_by_month(self) -> DataFrame:
        """Return the percentage of entries before noon, grouped by peer birth month."""
        swipes = self._tables["time_tracking"]
        peers = self._tables["peers"]
        return attendance.early_entries_by_month(swipes, peers)

    def campus_occupancy(self) -> DataFrame:
        """Return daily visitors, time on campus and peak occupancy."""
        return attendance.campus_occupancy(self._tables["time_tracking"])

    def campus_sessions(self, gap_secs: int = DEFAULT_SESSION_GAP_SECS) -> DataFrame:
        """Return each peer's campus sessions, with the breaks and time away per session."""
        return campus_sessions(
            get_timestamped_swipes(self._tables["time_tracking"]), gap_secs
        )

    def peer_scorecard(self) -> DataFrame:
        """Return one profile per peer, aggregated across the school tables."""
        peers, links, swipes = (
            self._tables[name] for name in ("peers", "peer_links", "time_tracking")
        )
        return peer_scorecard(
            peers, *self._checks_and_events(), self._ledger(), links, swipes
        )


REPORTS = {
    name: report for name, report in vars(SchoolReports).items() if name[0] != "_"
}

_OUTCOME_DEPENDENT_REPORTS = {
    "review_outcomes",
    "passed_tasks_xp",
    "block_completers",
    "passed_two_not_third",
    "most_tasks_peer",
    "task_prerequisite_gaps",
    "task_funnel",
    "task_routes",
}
# Intermediates that are materialized once per run when multiple requested reports depend on them.
_SHARED_INTERMEDIATES = {
    "outcomes": (SchoolReports.review_outcomes, _OUTCOME_DEPENDENT_REPORTS),
    "xp_totals": (SchoolReports.total_xp, {"total_xp", "max_xp_peer"}),
    "ledger": (
        SchoolReports._ledger,
        {"points_signed", "points_balance", "peer_scorecard"},
    ),
}

# Sort keys for reports that are published sorted. A "-" prefix means descending, with nulls last.
# For block_completers, each Reading mode produces only a subset of the listed columns.
REPORT_SORT_KEYS = {
    "points_balance": ("points_change", "peer"),
    "top_task_per_day": ("check_date", "task"),
    "block_completers": ("-check_date", "check_id", "-completed_on", "peer"),
    "most_friends": ("reading", "place"),
    "total_xp": ("-xp", "peer"),
}


def _build_sort_order(name: str, df: DataFrame) -> list[Column]:
    keys = (key for key in REPORT_SORT_KEYS[name] if key.lstrip("-") in df.columns)
    return [F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in keys]


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a report in ``REPORT_SORT_KEYS`` with its stored row positions, verifying the order."""
    return read_in_order(warehouse[name], _build_sort_order(name, warehouse[name]))


def _validate_requests(requests: Mapping[str, Mapping[str, Any]]) -> None:
    if not requests:
        raise ValueError("name at least one report")
    for name, parameters in requests.items():
        if name not in REPORTS:
            raise ValueError(
                f"unknown report {name!r}; expected one of {', '.join(REPORTS)}"
            )
        try:
            inspect.signature(REPORTS[name]).bind(None, **parameters)
        except TypeError as error:
            raise ValueError(f"report {name!r}: {error}") from None


def _materialize_shared_intermediates(
    warehouse: Warehouse, requested: set[str]
) -> dict[str, DataFrame]:
    reports = SchoolReports(warehouse)
    builders = {
        name: build
        for name, (build, consumers) in _SHARED_INTERMEDIATES.items()
        if len(consumers & requested) > 1
    }
    materialized_dfs = map_concurrently(
        warehouse.spark, lambda build: materialize(build(reports)), builders.values()
    )
    return dict(zip(builders, materialized_dfs, strict=True))


@in_own_scope
def run_reports(
    warehouse: Warehouse, today: date, requests: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Publish one table per requested report in a single commit, and return the row counts.

    ``requests`` maps report names to their parameters. Reports in ``REPORT_SORT_KEYS`` are globally
    sorted: reading their files in filename order yields the rows in sort order.
    """
    _validate_requests(requests)
    reports = SchoolReports(
        warehouse, today, **_materialize_shared_intermediates(warehouse, set(requests))
    )

    def build_report(name: str) -> tuple[str, Replace]:
        df = REPORTS[name](reports, **requests[name])
        return name, Replace(
            df.orderBy(*_build_sort_order(name, df)) if name in REPORT_SORT_KEYS else df
        )

    warehouse.commit(dict(map_concurrently(warehouse.spark, build_report, requests)))
    return union_by_name(
        warehouse[name].agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in requests
    )


@in_own_scope
def run_school_day(
    warehouse: Warehouse,
    lines: DataFrame,
    today: date,
    requests: Mapping[str, Mapping[str, Any]],
) -> DataFrame:
    """Ingest all incoming school feed lines, then call ``run_reports`` on the updated tables.

    The steps run in order: load peers, links and swipes; record review and autotest calls; validate
    all XP claims; settle the ledger. Each step commits separately and skips already processed data,
    so the job is safe to rerun after an interruption or after new lines are appended.
    """
    _validate_requests(requests)
    load(warehouse, lines, SCHOOL_FEEDS)
    intake.record_review_calls(warehouse, lines)
    intake.record_autotest_calls(warehouse, lines)
    intake.validate_xp_claims(warehouse)
    settle_ledger(warehouse)
    return run_reports(warehouse, today, requests)
