"""Tests for school data ingestion. All call records are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_results_equal,
    make_import_lines_df,
    collect_sorted_rows,
    run_sql,
)
from tillmark.plans import intake
from tillmark.plans.ledger import LEDGER
from tillmark.plans.school import SchoolReports, run_school_day
from tillmark.queries.standard import DAILY_REPORTS, TODAY
from tillmark.queries.statements import statement
from tillmark.schemas import SCHOOL_TABLES
from tillmark.sources.feeds import read_lines
from tillmark.streaming.school import gate_xp, keep_ledger

DAY = date(2023, 3, 21)


def make_review_calls_df(spark, *calls):
    return make_import_lines_df(
        spark, *(("p2p_calls", f"{call} {DAY} 10:00:00") for call in calls)
    )


def read_ledger(warehouse):
    return collect_sorted_rows(warehouse.reopened()[LEDGER])


@pytest.fixture
def school(warehouse_of):
    """Return a warehouse where Bob is reviewing Ann's check 5 and has three points from her."""
    return warehouse_of(
        peers=[("ann",), ("bob",)],
        tasks=[("K1", None, 100)],
        checks=[(5, "ann", "K1", date(2023, 3, 1))],
        check_events=[
            (40, 5, "p2p", "bob", "Start", 60),
            (41, 5, "xp", None, None, None, 100),
        ],
        peer_links=[(8, "points", "bob", "ann", 3), (9, "friend", "ann", "bob")],
    )


@pytest.fixture
def calls(spark):
    return make_review_calls_df(
        spark,
        "bob ann K1 Start",
        "bob ann K1 Success",
        "bob ann K1 Failure",
        "bob ann K1 Start",
        "ann bob K1 Start",
        "bob ann K1 Failure",
        "bob cy K1 Start",
        "bob ann \\N Start",
        "bob ann K1 Done",
    )


def test_review_calls_open_and_close_checks_in_order(school, calls):
    outcomes_df = intake.record_review_calls(school, calls)
    assert collect_sorted_rows(
        outcomes_df.select("line_id", "verdict", "check_id", "event_id")
    ) == [
        (1, "already_open", None, None),
        (2, "accepted", 5, 42),
        (3, "not_open", None, None),
        (4, "accepted", 6, 43),
        (5, "accepted", 7, 44),
        (6, "accepted", 6, 45),
        (7, "unknown_peer", None, None),
        (8, "incomplete", None, None),
    ]
    assert collect_sorted_rows(school["checks"])[1:] == [
        (6, "ann", "K1", DAY),
        (7, "bob", "K1", DAY),
    ]
    assert collect_sorted_rows(school["check_events"])[-1] == (
        45,
        6,
        "p2p",
        "bob",
        "Failure",
        36_000,
        None,
    )
    quarantined = dict(
        collect_sorted_rows(school["quarantine"].select("line_id", "verdict"))
    )
    assert list(quarantined) == [1, 3, 7, 8, 9] and quarantined[9] == "malformed"


def test_review_ingestion_is_atomic_and_idempotent(
    school, calls, stopped_before_commit
):
    with stopped_before_commit():
        intake.ingest_reviews(school, calls)
    after_abort = school.reopened()
    assert (after_abort["checks"].count(), after_abort["check_events"].count()) == (
        1,
        2,
    )
    assert LEDGER not in after_abort
    for _ in range(2):
        balances_df = intake.ingest_reviews(school.reopened(), calls)
        assert collect_sorted_rows(balances_df) == [
            ("ann", -4, 1, 1, -4),
            ("bob", 4, 1, 1, 4),
        ]
        assert read_ledger(school) == [("ann", "bob", 10, 1), ("bob", "ann", 8, 5)]
        assert school.reopened()["check_events"].count() == 6


def test_incremental_batch_continues_ids_and_ledger_totals(spark, school, calls):
    intake.ingest_reviews(school, calls)
    next_batch_df = make_review_calls_df(
        spark, "ann bob K1 Success", "ann bob K1 Start", "ann ann K1 Start"
    )
    intake.ingest_reviews(school, next_batch_df)
    assert [row[:2] for row in collect_sorted_rows(school["check_events"])[-3:]] == [
        (46, 7),
        (47, 8),
        (48, 9),
    ]
    assert read_ledger(school) == [
        ("ann", "ann", 11, 1),
        ("ann", "bob", 10, 2),
        ("bob", "ann", 8, 5),
    ]


def test_autotests_attach_to_the_latest_successful_review(spark, school, calls):
    intake.record_review_calls(school, calls)
    raw_lines = [
        "ann K1 Start 1:00:00",
        "bob K1 Start 1:00:00",
        "ann K1 Start 25:00:00",
    ]
    lines_df = make_import_lines_df(
        spark, *(("autotest_calls", line) for line in raw_lines)
    )
    first_df, rerun_df = (
        intake.record_autotest_calls(school.reopened(), lines_df) for _ in range(2)
    )
    assert_results_equal(rerun_df, first_df)
    assert [row[1] for row in collect_sorted_rows(first_df)] == [
        "accepted",
        "no_passed_review",
    ]
    autotests_df = school.reopened()["check_events"].where("stage = 'autotest'")
    assert collect_sorted_rows(autotests_df) == [
        (46, 5, "autotest", None, "Start", 3600, None)
    ]
    assert school.reopened()["quarantine"].where("feed = 'autotest_calls'").count() == 2


def test_xp_claim_is_rejected_until_check_passes(school, calls):
    with pytest.raises(intake.RejectedClaimsError):
        intake.validate_xp_claims(school, strict=True)
    assert school.reopened().version == 0
    intake.validate_xp_claims(school)
    assert collect_sorted_rows(school["xp_quarantine"]) == [(41, 5, 100, "not_passed")]
    intake.record_review_calls(school, calls)
    intake.validate_xp_claims(school, strict=True)
    assert (
        collect_sorted_rows(school["xp"]) == [(41, 5, 100)]
        and school["xp_quarantine"].isEmpty()
    )


@pytest.mark.parametrize("form", ["table", "file"])
def test_reingesting_appended_feed_does_not_duplicate_checks_or_points(
    spark, school, tmp_path, form
):
    raw_calls = [
        "ann bob K1 Start",
        "ann bob K1 Success",
        "ann bob K1 Failure",
        "ann bob K2 Start",
    ]
    for num_calls in (3, 4):
        lines_df = make_review_calls_df(spark, *raw_calls[:num_calls])
        if form == "file":
            (tmp_path / "calls").write_text(
                "\n".join(row[3] for row in collect_sorted_rows(lines_df))
            )
            lines_df = read_lines(spark, {"p2p_calls": f"{tmp_path}/calls"})
        balances_df = intake.ingest_reviews(school, lines_df)
    assert [row[0] for row in collect_sorted_rows(school["checks"])] == [5, 6, 7]
    assert school["quarantine"].count() == 1
    assert read_ledger(school) == [("ann", "bob", 10, 2), ("bob", "ann", 8, 4)]
    report_df = SchoolReports(school, DAY).points_balance()
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        balances_df.select("peer", "points_after")
    )


def test_daily_run_builds_scorecards_and_reruns_on_appended_input(spark, school):
    lines = [
        ("p2p_calls", f"bob ann K1 Success {DAY} 10:00:00"),
        ("p2p_calls", f"cy bob K1 Start {DAY} 10:00:00"),
        ("autotest_calls", "ann K1 Start 11:00:00"),
        ("time_tracking", f"1 cy {DAY} 9:00:00 1"),
        ("peers", "cy \\N"),
        ("autotest_calls", "ann K1 Success 11:05:00"),
    ]
    expected_others = [("bob", 0, 0, 1, 0, 3, 1, 0), ("cy", 0, 0, 0, 0, 1, 0, 1)]
    for num_lines, expected_ann in [(5, (0, 0, 1, 0)), (6, (1, 0, 0, 100))]:
        run_school_day(
            school,
            make_import_lines_df(spark, *lines[:num_lines]),
            DAY,
            {"peer_scorecard": {}},
        )
        scorecards = collect_sorted_rows(school["peer_scorecard"].drop("xp_rank"))
        assert scorecards == [("ann", *expected_ann, -4, 1, 0), *expected_others]
    assert school["check_events"].count() == 6


def test_daily_reports_match_reference_sql_after_xp_validation_and_ledger_upsert(
    awkward_warehouse, tmp_path
):
    warehouse = awkward_warehouse
    requests = DAILY_REPORTS | {"peer_scorecard": {}}
    run_school_day(warehouse, warehouse["import_lines"], TODAY, requests)
    for name in SCHOOL_TABLES:
        pq.write_table(warehouse[name].toArrow(), tmp_path / f"{name}.parquet")
    input_queries = {
        "check_events": f"""FROM check_events WHERE event_id NOT IN (
            SELECT event_id FROM ({statement("xp_validate")}) WHERE verdict <> 'accepted')""",
        "peer_links": f"""FROM peer_links WHERE kind <> 'points' UNION ALL
            SELECT link_id, 'points', checking_peer, checked_peer, points_amount
            FROM ({statement("ledger_upsert")})""",
    }
    for name, query in input_queries.items():
        pq.write_table(run_sql(tmp_path, query), tmp_path / f"{name}.parquet")
    for name in requests:
        assert_results_equal(warehouse[name], run_sql(tmp_path, statement(name)))
