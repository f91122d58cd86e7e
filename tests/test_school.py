"""Tests for school business rules on hand-written rows and for the reporting job."""

from datetime import date

import pytest

from tests.helpers import assert_results_equal, collect_sorted_rows, run_sql
from tillmark import Reading
from tillmark.plans.school import SchoolReports, run_reports
from tillmark.queries.standard import DAILY_REPORTS, TODAY
from tillmark.queries.statements import statement

PASS = [("p2p", "Success")]
FAIL = [("p2p", "Failure")]


@pytest.fixture
def reports_of(warehouse_of):
    """Return a SchoolReports factory for ``(peer, task, logs)`` checks.

    Checks are dated ``TODAY`` and occur in list order. An integer log entry is an XP amount.
    """

    def make_reports(checks=(), **tables):
        events = [
            (
                (check_id, "xp", None, None, None, entry)
                if isinstance(entry, int)
                else (check_id, entry[0], "bob", entry[1], check_id)
            )
            for check_id, (_, _, logs) in enumerate(checks)
            for entry in [("p2p", "Start"), *logs]
        ]
        warehouse = warehouse_of(
            checks=[
                (check_id, peer, task, TODAY)
                for check_id, (peer, task, _) in enumerate(checks)
            ],
            check_events=[(event_id, *event) for event_id, event in enumerate(events)],
            **tables,
        )
        return SchoolReports(warehouse, TODAY)

    return make_reports


def test_autotest_can_leave_reviewed_check_pending_or_failed(reports_of):
    started = [*PASS, ("autotest", "Start")]
    finished = [
        [*started, ("autotest", status)] for status in ("Success", "Failure", "success")
    ]
    logs_per_check = [[], PASS, PASS + FAIL, started, *finished]
    outcomes_df = reports_of(
        [("ann", "K1_a", logs) for logs in logs_per_check]
    ).review_outcomes()
    expected = "pending passed failed pending passed failed pending"
    assert [row[-1] for row in collect_sorted_rows(outcomes_df)] == expected.split()


def test_block_completion_requires_max_title_by_default_and_all_tasks_in_spec_mode(
    reports_of,
):
    titles = ["C++9_a", "C++10_b", "C++X1_c", "CC1_d"]
    passed_checks = [
        ("ann", "C++9_a"),
        ("bob", "C++9_a"),
        ("bob", "C++10_b"),
        ("cy", "C++10_b"),
    ]
    reports = reports_of(
        [(*check, PASS) for check in passed_checks],
        tasks=[(title,) for title in titles],
    )
    assert [row[1] for row in collect_sorted_rows(reports.block_completers("C++"))] == [
        "ann",
        "bob",
    ]
    assert collect_sorted_rows(reports.block_completers("C++", Reading.SPEC)) == [
        ("bob", TODAY)
    ]
    assert reports.block_completers("C", Reading.SPEC).isEmpty()


def test_lucky_day_streak_requires_80_percent_xp_and_skips_pending_checks(reports_of):
    logs_per_check = [
        [*PASS, 80],
        [*PASS, 79],
        [*PASS, 80],
        [],
        [*PASS, 1, 100],
        FAIL,
        [*PASS, 90],
    ]
    reports = reports_of(
        [("ann", "K1_a", logs) for logs in logs_per_check], tasks=[("K1_a", None, 100)]
    )
    assert collect_sorted_rows(reports.lucky_days(1)) == [(TODAY, 1)]
    assert collect_sorted_rows(reports.lucky_days(1, Reading.SPEC)) == [(TODAY, 2)]


def test_signed_and_raw_ledgers_produce_same_balances(reports_of):
    transfers = [
        ("ann", "bob", 1),
        ("ann", "bob", 1),
        ("bob", "ann", 3),
        ("cy", "cy", 4),
    ]
    reports = reports_of(
        peer_links=[
            (link_id, "points", *transfer) for link_id, transfer in enumerate(transfers)
        ]
    )
    expected_signed = [("ann", "bob", -2, -1), ("bob", "ann", 3, 1), ("cy", "cy", 4, 0)]
    assert collect_sorted_rows(reports.points_signed()) == expected_signed
    for from_signed in (False, True):
        assert collect_sorted_rows(reports.points_balance(from_signed)) == [
            ("ann", -1),
            ("bob", 1),
            ("cy", 0),
        ]


def test_balances_preserve_sign_of_negative_totals(reports_of):
    transfers = [("ann", "bob", -2), ("cy", "bob", -1), ("bob", "cy", -4)]
    reports = reports_of(
        peer_links=[
            (link_id, "points", *transfer) for link_id, transfer in enumerate(transfers)
        ]
    )
    balances_df = reports.points_balance(from_signed=True)
    assert collect_sorted_rows(balances_df) == [("ann", -2), ("bob", -1), ("cy", 3)]


def test_absences_and_visits_are_measured_between_consecutive_swipes(reports_of):
    yesterday = date(2023, 3, 10)
    swipes = [(0, 1), (100, 2), (200, 2), (500, 1), (500, 2), (900, 1), (950, 2)]
    rows = [
        (swipe_id, "ann", yesterday, *swipe) for swipe_id, swipe in enumerate(swipes)
    ]
    reports = reports_of(time_tracking=rows)
    assert collect_sorted_rows(reports.long_absences(minutes=11)) == [("ann", 700)]
    assert reports.long_absences(minutes=12).isEmpty()
    assert collect_sorted_rows(reports.campus_occupancy()) == [
        (yesterday, 1, 150, 1, 0)
    ]


def test_report_run_writes_each_report(awkward_warehouse, awkward_dir, tmp_path):
    run_reports(awkward_warehouse, date(2023, 3, 1), {"stayed_all_day": {}})
    row_counts = dict(
        collect_sorted_rows(run_reports(awkward_warehouse, TODAY, DAILY_REPORTS))
    )
    assert row_counts.keys() == DAILY_REPORTS.keys()
    for name, count in row_counts.items():
        expected = run_sql(awkward_dir, statement(name))
        assert_results_equal(awkward_warehouse.reopened()[name], expected)
        assert count == expected.num_rows and (tmp_path / "warehouse" / name).is_dir()


@pytest.mark.parametrize(
    "bad",
    [
        {"horoscope": {}},
        {"most_friends": {}},
        {"total_xp": {"count": 1}},
        {"_ledger": {}},
    ],
)
def test_invalid_request_is_rejected_before_any_write(awkward_warehouse, tmp_path, bad):
    with pytest.raises(ValueError):
        run_reports(awkward_warehouse, TODAY, {"last_arrival": {}} | bad)
    assert not (tmp_path / "warehouse").exists()
