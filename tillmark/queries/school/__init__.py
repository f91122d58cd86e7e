"""Reports on checks, XP, points, friends and attendance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.stacking import union_by_name
from tillmark.plans.school import (
    SchoolReports,
    read_report,
    run_reports,
    run_school_day,
)
from tillmark.queries.standard import DAILY_REPORTS, TODAY, create_sandbox_warehouse
from tillmark.reading import Reading
from tillmark.session import map_concurrently
from tillmark.sources.warehouse import Warehouse


def _create_school_reports(spark: SparkSession, data_dir: str) -> SchoolReports:
    return SchoolReports(Warehouse(spark, data_dir), TODAY)


def peer_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 24 daily reports, each as its own table, and return their row counts."""
    return run_reports(create_sandbox_warehouse(spark, data_dir), TODAY, DAILY_REPORTS)


def ordered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five sorted reports and read them back with row numbers."""
    amount_exprs = {
        "points_balance": "points_change",
        "top_task_per_day": "check_count",
        "block_completers": "bigint(NULL)",
        "most_friends": "friends_count",
        "total_xp": "xp",
    }
    warehouse = create_sandbox_warehouse(spark, data_dir)
    run_reports(warehouse, TODAY, {name: DAILY_REPORTS[name] for name in amount_exprs})

    def read_labelled_report(name: str) -> DataFrame:
        extra_columns = {"report": F.lit(name), "amount": F.expr(amount_exprs[name])}
        return read_report(warehouse, name).withColumns(extra_columns)

    return union_by_name(
        map_concurrently(spark, read_labelled_report, amount_exprs), fill_missing=True
    ).select("report", "row_no", "peer", "task", "check_date", "check_id", "amount")


def school_intake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending school lines, publish the daily reports, and return the scorecards."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    report_params = DAILY_REPORTS | {"peer_scorecard": {}}
    run_school_day(warehouse, warehouse["import_lines"], TODAY, report_params)
    return warehouse["peer_scorecard"]


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's outcome (passed, failed or pending) and the status of both stages."""
    return _create_school_reports(spark, data_dir).review_outcomes()


def review_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success and failure percentages for autotests and for checks overall."""
    return _create_school_reports(spark, data_dir).review_success_rate()


def top_task_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently checked task per day, including ties."""
    return _create_school_reports(spark, data_dir).top_task_per_day()


def last_review_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of the most recently completed review."""
    return _create_school_reports(spark, data_dir).last_review_duration()


def birthday_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of peers who passed and who failed a check on their birthday."""
    return _create_school_reports(spark, data_dir).birthday_reviews()


def lucky_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days that start with at least two consecutive successful checks."""
    return _create_school_reports(spark, data_dir).lucky_days(
        **DAILY_REPORTS["lucky_days"]
    )


def lucky_days_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with at least two consecutive successful checks at any time."""
    return _create_school_reports(spark, data_dir).lucky_days(
        **DAILY_REPORTS["lucky_days"], reading=Reading.SPEC
    )


def passed_tasks_xp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XP claimed for each passed check, with the task's short name."""
    return _create_school_reports(spark, data_dir).passed_tasks_xp()


def total_xp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each peer's XP, using the best result per task."""
    return _create_school_reports(spark, data_dir).total_xp()


def max_xp_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer with the most XP."""
    return _create_school_reports(spark, data_dir).max_xp_peer()


def block_completers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passed check for the final task of block K."""
    return _create_school_reports(spark, data_dir).block_completers(
        **DAILY_REPORTS["block_completers"]
    )


def block_completers_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peers who passed every task of block K, with their completion date."""
    reports = _create_school_reports(spark, data_dir)
    return reports.block_completers(
        **DAILY_REPORTS["block_completers"], reading=Reading.SPEC
    )


def block_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of peers who started only block DB, only NET, both or neither."""
    return _create_school_reports(spark, data_dir).block_overlap(
        **DAILY_REPORTS["block_overlap"]
    )


def passed_two_not_third(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peers who passed the second and third tasks of block K but not the fourth."""
    return _create_school_reports(spark, data_dir).passed_two_not_third(
        **DAILY_REPORTS["passed_two_not_third"]
    )


def most_tasks_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top peer by passed checks and the top peer by distinct passed tasks."""
    return _create_school_reports(spark, data_dir).most_tasks_peer()


def task_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's direct and transitive prerequisites."""
    return _create_school_reports(spark, data_dir).task_depth()


def task_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's remaining path to every leaf task, with the next task and its XP."""
    return _create_school_reports(spark, data_dir).task_routes()


def points_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per peer pair, signed by who received more, and net of the reverse pair."""
    return _create_school_reports(spark, data_dir).points_signed()


def points_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's points earned by reviewing minus points paid for being reviewed."""
    return _create_school_reports(spark, data_dir).points_balance()


def points_balance_from_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's points balance from the signed ledger."""
    return _create_school_reports(spark, data_dir).points_balance(from_signed=True)


def recommended_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer most recommended by each peer's friends."""
    return _create_school_reports(spark, data_dir).recommended_reviewer()


def most_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three peers by friend count, treating links as directed and as mutual."""
    return _create_school_reports(spark, data_dir).most_friends(
        **DAILY_REPORTS["most_friends"]
    )


def stayed_all_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peers who visited campus today with no intermediate exits."""
    return _create_school_reports(spark, data_dir).stayed_all_day()


def longest_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer who spent the most time on campus today."""
    return _create_school_reports(spark, data_dir).longest_presence()


def last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer who entered last today."""
    return _create_school_reports(spark, data_dir).last_arrival()


def early_arrivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peers who entered before 17:30 at least three times."""
    return _create_school_reports(spark, data_dir).early_arrivers(
        **DAILY_REPORTS["early_arrivers"]
    )


def frequent_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peers with multiple exits in the last ten days, with and without end-of-day exits."""
    return _create_school_reports(spark, data_dir).frequent_leavers(
        **DAILY_REPORTS["frequent_leavers"]
    )


def long_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peers who were away for more than ten minutes in total during yesterday's visit."""
    return _create_school_reports(spark, data_dir).long_absences(
        **DAILY_REPORTS["long_absences"]
    )


def early_entries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of entries before noon, grouped by peer birth month."""
    return _create_school_reports(spark, data_dir).early_entries_by_month()


def campus_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitors, time on campus and peak occupancy."""
    return _create_school_reports(spark, data_dir).campus_occupancy()


def task_prerequisite_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks that peers attempted before passing all prerequisites."""
    return _create_school_reports(spark, data_dir).task_prerequisite_gaps()


def task_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's funnel (eligible, attempted, passed), with attempts and days taken."""
    return _create_school_reports(spark, data_dir).task_funnel()


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the friendship graph."""
    return _create_school_reports(spark, data_dir).friend_circles()


def reviewer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each peer by recommendations received, weighted by each recommender's own score."""
    return _create_school_reports(spark, data_dir).reviewer_influence()


def peer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per peer with checks, XP, XP rank, points, friends and days on campus."""
    return _create_school_reports(spark, data_dir).peer_scorecard()
