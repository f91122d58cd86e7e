"""Tests for the school history load, task routes and report ordering. Input files are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_results_equal, collect_sorted_rows, run_sql
from tillmark import Warehouse
from tillmark.cli import main
from tillmark.plans.school import (
    REPORT_SORT_KEYS,
    SchoolReports,
    read_report,
    run_reports,
)
from tillmark.plans.school_history import load_history
from tillmark.queries.standard import DAILY_REPORTS, TODAY
from tillmark.queries.statements import statement
from tillmark.schemas import SCHOOL_TABLES

FILES = {
    "peers": {
        "ann \\N": "accepted",
        "bob \\N": "accepted",
        "ann 2000-01-01": "duplicate_key",
    },
    "tasks": {
        "K1 \\N 100": "accepted",
        "K2 K1 -1": "broken_rule",
        "\\N K1 5": "null_key",
    },
    "checks": {
        "1 ann K1 \\N": "accepted",
        "2 zed K1 \\N": "orphan",
        "3 ann K2 \\N": "accepted",
    },
    "p2p": {
        "1 1 bob Start 9:00:00": "accepted",
        "2 1 bob Success 9:30:00": "accepted",
        "2 1 bob Failure 9:30:00": "duplicate_key",
        "3 2 bob Start 9:00:00": "orphan",
        "4 3 bob Success 9:00:00": "accepted",
    },
    "autotest": {"1 1 Success 9:40:00": "accepted", "2 1 Failure": "malformed"},
    "xp": {
        "1 1 100": "accepted",
        "2 1 101": "above_maximum",
        "3 2 5": "orphan",
        "4 3 7": "accepted",
    },
    "friend": {"5 ann bob": "accepted"},
    "recommendation": {"6 ann zed": "orphan"},
    "points": {"7 bob ann 2": "accepted"},
}


def test_history_load_applies_rows_and_points_exactly_once_after_interruption(
    spark, awkward_dir, tmp_path, stopped_before_commit
):
    school, source = Warehouse(spark, tmp_path / "school"), Warehouse(
        spark, awkward_dir
    )
    with stopped_before_commit():
        load_history(school, source)
    first_run, rerun = (
        collect_sorted_rows(load_history(school.reopened(), source)) for _ in range(2)
    )
    assert (
        first_run
        == rerun
        == collect_sorted_rows(run_sql(awkward_dir, statement("school_history_load")))
    )

    school, accepted_keys = school.reopened(), {
        row[:2] for row in first_run if row[2] == "accepted"
    }
    for name in SCHOOL_TABLES:
        feed_index = {"check_events": 2, "peer_links": 1}.get(name)
        assert collect_sorted_rows(school[name]) == [
            row
            for row in collect_sorted_rows(source[name])
            if (row[feed_index] if feed_index else name, str(row[0])) in accepted_keys
        ]
        pq.write_table(school[name].toArrow(), tmp_path / f"{name}.parquet")
    assert_results_equal(
        school["ledger"], run_sql(tmp_path, statement("ledger_upsert")).drop(["action"])
    )
    assert school["quarantine"].count() == len(first_run) - len(accepted_keys)
    with pytest.raises(ValueError, match="empty school"):
        load_history(Warehouse(spark, tmp_path / "other", awkward_dir), source)


def test_school_setup_loads_files_with_independent_id_sequences(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines))
    file_args = (f"{name}={tmp_path / name}" for name in FILES)
    main(["school-setup", *file_args, "--warehouse", f"{tmp_path}/school"])
    school = Warehouse(spark, tmp_path / "school")
    assert collect_sorted_rows(
        school["quarantine"].select("feed", "line_text", "verdict")
    ) == sorted(
        (name, *line)
        for name in FILES
        for line in FILES[name].items()
        if line[1] != "accepted"
    )
    assert [row[0] for row in collect_sorted_rows(school["check_events"])] == [
        3,
        4,
        5,
        6,
        12,
        14,
    ]
    assert collect_sorted_rows(school["ledger"]) == [("bob", "ann", 7, 3)]
    assert collect_sorted_rows(SchoolReports(school).total_xp()) == [("ann", 107)]


def reference_routes(tasks, passed_checks, peers, goals):
    parents, xp_by_task = ({task[0]: task[i] for task in tasks} for i in (1, 2))
    for peer in peers:
        for goal in goals:
            route, title = [], goal
            while (
                title in parents
                and title not in route
                and (peer, title) not in passed_checks
            ):
                route, title = [title, *route], parents[title]
            if route:
                is_blocked = title is not None and (peer, title) not in passed_checks
                total_xp = sum(xp_by_task[step] or 0 for step in route)
                yield peer, goal, route[0], len(route), " > ".join(
                    route
                ), total_xp, is_blocked


def test_task_routes_stop_at_passed_tasks_missing_parents_and_cycles(
    warehouse_of, configure
):
    # Set Spark's recursive CTE limits below what the task hierarchy requires.
    configure(
        {"spark.sql.cteRecursionLevelLimit": "2", "spark.sql.cteRecursionRowLimit": "5"}
    )
    tasks = generate_edge_case_tables(seed=1)["tasks"]
    peers = ["ann", "bob", "idle"]
    passed_checks = [
        ("ann", "K2_text+"),
        ("ann", "K2_text+"),
        ("ann", "gone"),
        ("bob", "RING1_a"),
    ]
    warehouse = warehouse_of(
        peers=[(name,) for name in peers],
        tasks=tasks,
        checks=[
            (i, *check)
            for i, check in enumerate([*passed_checks, ("idle", "K1_intro")])
        ],
        check_events=[
            (i, i, "p2p", None, "Success") for i in range(len(passed_checks))
        ],
    )
    goals = [title for title, _, _ in tasks] + ["no such task"]
    routes_df = SchoolReports(warehouse).task_routes(goals)
    assert collect_sorted_rows(routes_df) == sorted(
        reference_routes(tasks, passed_checks, peers, goals)
    )


def test_reports_are_globally_sorted_when_read_in_filename_order(
    awkward_warehouse, spread_out, scalable_plans_only
):
    sort_keys = {
        "points_balance": lambda row: (row["points_change"], row["peer"]),
        "top_task_per_day": lambda row: (row["check_date"], row["task"]),
        "block_completers": lambda row: (
            -row["check_date"].toordinal() if row["check_date"] else 0,
            row["check_id"],
        ),
        "most_friends": lambda row: (row["reading"], row["place"]),
        "total_xp": lambda row: (-row["xp"], row["peer"]),
    }
    run_reports(
        awkward_warehouse,
        TODAY,
        {name: DAILY_REPORTS[name] for name in REPORT_SORT_KEYS},
    )
    for name, sort_key in sort_keys.items():
        files = sorted(
            Path(urlparse(uri).path) for uri in awkward_warehouse[name].inputFiles()
        )
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and rows == sorted(rows, key=sort_key)


def test_read_report_raises_on_unsorted_rows(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.publish(
        "total_xp", spark.range(9).selectExpr("string(id) AS peer", "id AS xp")
    )
    with pytest.raises(RuntimeError, match="8 rows are out of order"):
        read_report(warehouse, "total_xp")
