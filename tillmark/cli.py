"""CLI with one subcommand per job. Run ``python -m tillmark --help`` to list them."""

import argparse
import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.exact import LIMIT_TYPE
from tillmark.operators.retail.groups import MarginMethod
from tillmark.operators.retail.offers import (
    Campaign,
    CheckTarget,
    CrossSellLimits,
    RewardLimits,
)
from tillmark.operators.retail.scenarios import LIMIT_COLUMNS
from tillmark.plans import exports, intake, loading
from tillmark.plans.consolidation import consolidate
from tillmark.plans.first_run import set_up_retail
from tillmark.plans.ledger import settle_ledger
from tillmark.plans.refresh import refresh_history, refresh_views
from tillmark.plans.retail import (
    OFFER_BOOK,
    OFFER_KINDS,
    VIEWS,
    OfferSettings,
    plan_campaign,
    publish_offers,
    publish_views,
    run_offers,
    settle_offers,
)
from tillmark.plans.school import REPORTS, run_reports, run_school_day
from tillmark.plans.school_history import ROW_SETS, load_history_files
from tillmark.queries import QUERIES
from tillmark.reading import Reading
from tillmark.schemas import AUTOTEST_CALLS, REVIEW_CALLS, TABLES
from tillmark.scratch import scratch_scope
from tillmark.session import build_session
from tillmark.sources.delimited import FORMATS, Dialect
from tillmark.sources.feeds import read_lines
from tillmark.sources.warehouse import Warehouse
from tillmark.sql import register_functions
from tillmark.streaming import calls, durations, retail, school, sessions
from tillmark.streaming.runner import read_stream

# Maps each streaming job name to its entry point and source table.
STREAMS = {
    "ledger": (school.keep_ledger, "check_events"),
    "calls": (calls.record_calls, "import_lines"),
    "xp-gate": (school.gate_xp, "check_events"),
    "outcomes": (school.keep_outcomes, "check_events"),
    "presence": (school.keep_presence, "time_tracking"),
    "durations": (durations.keep_durations, "check_events"),
    "sessions": (sessions.keep_sessions, "time_tracking"),
    "transactions": (retail.import_transactions, "import_lines"),
    "views": (retail.keep_views, "import_lines"),
    "activity": (retail.keep_activity, "card_transactions"),
}

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], DataFrame | None]


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).count().orderBy(*columns)


def _paths(args: Arguments) -> dict[str, str]:
    return dict(item.partition("=")[::2] for item in args.files)


def _load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Append headerless delimited files to their tables and quarantine rejected lines."""
    verdicts_df = loading.load_files(
        warehouse, _paths(args), Dialect(args.delimiter, args.escaped)
    )
    return _count_by(verdicts_df, "feed", "verdict")


def _setup(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load the nine retail source files and publish the four retail views."""
    set_up_retail(warehouse, args.folder, args.escaped)
    return _count_by(warehouse[loading.LOAD_LOG], "verdict")


def _school_setup(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Validate and backfill a school's full history from files, and initialize its ledger."""
    verdicts_df = load_history_files(
        warehouse, _paths(args), Dialect(args.delimiter, args.escaped)
    )
    return _count_by(verdicts_df, "row_set", "verdict")


def _rewrite(warehouse: Warehouse, args: Arguments) -> None:
    """Compact each table into a single batch using the currently configured bucket count."""
    warehouse.rewrite(args.tables)


def _consolidate(warehouse: Warehouse, _: Arguments) -> None:
    """Build cards, products, events and links from the loaded normalized tables."""
    print("published:", ", ".join(consolidate(warehouse)) or "nothing")


def _export(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Export a table as delimited files and verify that the round trip is lossless."""
    if args.format:
        stats_df = exports.export_table(warehouse, args.table, args.path, args.format)
    else:
        stats_df = exports.export_delimited(
            warehouse, args.table, args.path, args.delimiter
        )
    print(
        exports.get_export_folder(
            args.path, args.table, args.format or exports.DELIMITED_FORMAT
        )
    )
    return stats_df


def _build_margin_method(args: Arguments) -> MarginMethod:
    return MarginMethod(args.margin, args.margin_days, args.margin_purchases)


def _views(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the four retail views for an analysis date."""
    publish_views(
        warehouse, args.as_of, args.only, args.reading, _build_margin_method(args)
    )


def _offers(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Publish the retail views, the three personalized offer types and the offer book."""
    method = "period" if args.period else "count"
    settings = OfferSettings(
        Campaign(*args.campaign, args.added_visits) if args.campaign else None,
        CheckTarget(
            method, args.coefficient, args.last_purchases, *(args.period or ())
        ),
        RewardLimits(args.max_churn, args.max_discount_share, args.margin_share),
        CrossSellLimits(
            args.groups,
            args.max_churn,
            args.max_stability,
            args.max_sku_share,
            args.margin_share,
        ),
    )
    if args.only:
        return publish_offers(warehouse, args.as_of, args.only, settings, args.reading)
    offer_book_df = run_offers(
        warehouse, args.as_of, settings, args.reading, _build_margin_method(args)
    )
    return _count_by(offer_book_df, "offer_kind")


def _scenarios(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Compare reward scenarios against a baseline, reading one set of limits per CSV row."""
    schema = ", ".join(f"{name} {LIMIT_TYPE}" for name in LIMIT_COLUMNS)
    scenarios_df = warehouse.spark.read.csv(args.path, schema, mode="FAILFAST")
    return plan_campaign(
        warehouse, scenarios_df, RewardLimits(*args.baseline), args.as_of
    )


def _settle(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Match qualifying purchases to the offer book and calculate the rewards owed."""
    settlements_df = settle_offers(
        warehouse, warehouse[OFFER_BOOK], Campaign(args.start, args.end)
    )
    return settlements_df.groupBy("offer_kind").sum("reward_amount")


def _refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally refresh the four retail views for customers affected by new rows."""
    refresh_views(warehouse, args.as_of)


def _history(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Refresh the purchase history table from the loaded data."""
    return _count_by(refresh_history(warehouse, args.as_of), "action")


def _parse_report_requests(args: Arguments) -> dict[str, dict]:
    requests = (item.partition("=") for item in args.reports)
    return {name: json.loads(parameters or "{}") for name, _, parameters in requests}


def _reports(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Publish school reports, each as its own table."""
    return run_reports(warehouse, args.today, _parse_report_requests(args))


def _day(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Ingest the school's feeds and calls, validate XP, update the ledger and publish reports."""
    lines_df = read_lines(warehouse.spark, _paths(args))
    return run_school_day(warehouse, lines_df, args.today, _parse_report_requests(args))


def _reviews(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Ingest review call files as checks and events, and transfer points for the reviews."""
    lines_df = read_lines(warehouse.spark, {REVIEW_CALLS.name: args.path})
    return _count_by(
        intake.record_review_calls(warehouse, lines_df, pay=True), "verdict"
    )


def _autotests(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Ingest autotest call files as events."""
    lines_df = read_lines(warehouse.spark, {AUTOTEST_CALLS.name: args.path})
    return _count_by(intake.record_autotest_calls(warehouse, lines_df), "verdict")


def _ledger(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Apply unprocessed transfers and review starts to the points ledger."""
    return _count_by(settle_ledger(warehouse), "action")


def _xp(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Publish the valid XP claims, and quarantine the rest."""
    return _count_by(intake.validate_xp_claims(warehouse, args.strict), "verdict")


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a directory."""
    job, table = STREAMS[args.job]
    timeout_args = [] if args.seconds is None else [args.seconds]
    if timeout_args and args.job not in ("durations", "sessions"):
        raise ValueError("only the durations and sessions jobs take --seconds")
    stream_df = read_stream(warehouse.spark, table, args.path)
    job(stream_df, warehouse, args.every, *timeout_args).awaitTermination()


def _sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run SQL against the tables, with reports, views and offers available as functions."""
    register_functions(warehouse, args.as_of, args.today)
    result_df = warehouse.spark.sql(args.statement)
    return warehouse.publish(args.into, result_df) if args.into else result_df


def _query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a predefined query, such as an audit, and publish its result as query_<name>."""
    input_dir = (
        warehouse.folder.path if warehouse.version else args.source or args.warehouse
    )
    return warehouse.publish(
        f"query_{args.name}", QUERIES[args.name](warehouse.spark, input_dir)
    )


def _add_date_option(add_argument: Callable) -> None:
    add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="by default the stored analysis date",
    )


def _add_report_options(add_argument: Callable) -> None:
    add_argument("reports", nargs="+", metavar="REPORT[=JSON]", help=", ".join(REPORTS))
    add_argument("--today", type=date.fromisoformat, required=True)


def _add_view_options(add_argument: Callable) -> None:
    _add_date_option(add_argument)
    add_argument("--reading", type=Reading, choices=list(Reading), default=Reading.CODE)
    add_argument(
        "--margin",
        default="all",
        help="period, transaction, or anything else for all history",
    )
    add_argument("--margin-days", type=int, default=MarginMethod.days)
    add_argument("--margin-purchases", type=int, default=MarginMethod.purchases)


def _add_offer_options(add_argument: Callable) -> None:
    date_range_kwargs = {"nargs": 2, "metavar": ("START", "END")}
    add_argument(
        "--campaign",
        type=datetime.fromisoformat,
        help="needed for more visits",
        **date_range_kwargs,
    )
    add_argument("--added-visits", type=int, default=Campaign.added_visits)
    add_argument(
        "--period",
        type=date.fromisoformat,
        help="average over it, not by count",
        **date_range_kwargs,
    )
    add_argument("--last-purchases", type=int, default=CheckTarget.count)
    add_argument("--coefficient", type=Decimal, default=CheckTarget.coefficient)
    add_argument("--max-churn", type=Decimal, default=RewardLimits.max_churn)
    add_argument(
        "--max-discount-share", type=Decimal, default=RewardLimits.max_discount_share
    )
    add_argument("--margin-share", type=Decimal, default=RewardLimits.margin_share)
    add_argument("--groups", type=int, default=CrossSellLimits.groups)
    add_argument("--max-stability", type=Decimal, default=CrossSellLimits.max_stability)
    add_argument("--max-sku-share", type=Decimal, default=CrossSellLimits.max_sku_share)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmark")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that the job writes to"
        )
        subparser.add_argument(
            "--source", help="a folder of input tables, which is only read"
        )
        return subparser.add_argument

    add_argument = add_command("load", _load)
    add_argument("files", nargs="+", metavar="TABLE=PATH")
    add_argument(
        "--delimiter",
        help="by default a tab for retail tables and a space for school tables",
    )
    add_argument(
        "--escaped",
        action="store_true",
        help="the files use backslash escapes, as exports do",
    )

    add_argument = add_command("setup", _setup)
    add_argument("folder")
    add_argument(
        "--escaped",
        action="store_true",
        help="the files use backslash escapes, as exports do",
    )

    add_argument = add_command("school-setup", _school_setup)
    add_argument("files", nargs="+", metavar="SET=PATH", help=", ".join(ROW_SETS))
    add_argument("--delimiter", help="by default a space")
    add_argument(
        "--escaped",
        action="store_true",
        help="the files use backslash escapes, as exports do",
    )

    add_command("consolidate", _consolidate)
    add_command("rewrite", _rewrite)("tables", nargs="+")

    add_argument = add_command("export", _export)
    add_argument("table", choices=TABLES)
    add_argument("path")
    add_argument("--format", choices=FORMATS)
    add_argument("--delimiter", default=" ", help="used when no format is given")

    add_argument = add_command("views", _views)
    add_argument("--only", nargs="+", choices=VIEWS, default=list(VIEWS))
    _add_view_options(add_argument)

    add_argument = add_command("offers", _offers)
    add_argument(
        "--only", choices=OFFER_KINDS, help="publish nothing but this kind of offer"
    )
    _add_view_options(add_argument)
    _add_offer_options(add_argument)

    add_argument = add_command("scenarios", _scenarios)
    add_argument("path", help=f"without a header, each line {','.join(LIMIT_COLUMNS)}")
    add_argument("--baseline", type=Decimal, nargs=3, metavar=LIMIT_COLUMNS, default=())
    _add_date_option(add_argument)

    add_argument = add_command("settle", _settle)
    add_argument("start", type=datetime.fromisoformat, help="when the campaign began")
    add_argument("end", type=datetime.fromisoformat, help="when it ended, inclusive")

    _add_date_option(add_command("history", _history))
    _add_date_option(add_command("refresh", _refresh))
    _add_report_options(add_command("reports", _reports))

    add_argument = add_command("day", _day)
    _add_report_options(add_argument)
    add_argument(
        "--feed", dest="files", action="append", required=True, metavar="FEED=PATH"
    )

    add_command("reviews", _reviews)("path")
    add_command("autotests", _autotests)("path")
    add_command("ledger", _ledger)
    add_command("xp", _xp)(
        "--strict", action="store_true", help="fail if any claim is refused"
    )

    add_argument = add_command("stream", _stream)
    add_argument("job", choices=STREAMS)
    add_argument("path")
    add_argument(
        "--every",
        help='such as "1 minute"; without it, the job ends when it has caught up',
    )
    add_argument(
        "--seconds",
        type=int,
        help="when a review is overdue, or the pause that ends a session",
    )

    add_argument = add_command("sql", _sql)
    add_argument("statement")
    add_argument("--into", metavar="TABLE", help="publish the result under this name")
    add_argument(
        "--today",
        type=date.fromisoformat,
        help="the default day of the attendance reports",
    )
    _add_date_option(add_argument)

    add_command("query", _query)(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and print a summary of the results."""
    args = _build_parser().parse_args(argv)
    # An existing active session is owned by the caller, so don't stop it on exit.
    active_session = SparkSession.getActiveSession()
    with (
        nullcontext(active_session) if active_session else build_session()
    ) as spark, scratch_scope(spark):
        summary_df = args.run(Warehouse(spark, args.warehouse, args.source), args)
        if summary_df is not None:
            summary_df.show(len(REPORTS), truncate=60)
