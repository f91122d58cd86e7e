"""Initial load of a school's full history, with all validation rules applied.

The history consists of ten row sets that load into six tables. Parent tables are validated before
child tables, so rejecting a check also rejects its events. XP claims are validated against accepted
events only.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.admission import (
    is_accepted,
    reject_duplicate_keys,
    validate_lines,
)
from tillmark.operators.school.experience import with_xp_verdict
from tillmark.operators.school.reviews import review_outcomes
from tillmark.operators.stacking import union_by_name
from tillmark.plans.batches import quarantined
from tillmark.plans.ledger import LEDGER, settle_ledger
from tillmark.plans.loading import parents_first
from tillmark.schemas import (
    AUTOTEST,
    FRIEND,
    P2P,
    POINTS,
    RECOMMENDATION,
    SCHOOL_TABLES,
    TABLES,
    XP,
)
from tillmark.scratch import in_own_scope, materialize
from tillmark.session import map_concurrently
from tillmark.sources.delimited import DEFAULT_DIALECT, Dialect
from tillmark.sources.feeds import parse_feed, read_lines
from tillmark.sources.tables import Replace
from tillmark.sources.warehouse import Warehouse

HISTORY_LOG = "history_log"

# Tables with multiple row sets, mapped to their discriminator column and each set's file layout.
_MULTI_SET_TABLES = {
    "check_events": (
        "stage",
        {P2P: "review_log", AUTOTEST: "autotest_log", XP: "xp_log"},
    ),
    "peer_links": (
        "kind",
        {FRIEND: "friends", RECOMMENDATION: "recommendations", POINTS: "transfers"},
    ),
}


def _get_row_sets(table: str) -> Mapping[str, str]:
    return _MULTI_SET_TABLES[table][1] if table in _MULTI_SET_TABLES else {table: table}


ROW_SETS = {
    name: layout
    for table in SCHOOL_TABLES
    for name, layout in _get_row_sets(table).items()
}


def _row_set_column(table: str) -> Column:
    return (
        F.col(_MULTI_SET_TABLES[table][0])
        if table in _MULTI_SET_TABLES
        else F.lit(table)
    )


def load_history(warehouse: Warehouse, source: Warehouse) -> DataFrame:
    """Load the six school tables from ``source`` into an empty school; return each row's verdict.

    Rows with an unknown stage or kind are ignored. Accepted rows are written unchanged in the same
    commit as the quarantined rows, and the ledger is then settled. The load is idempotent: a rerun
    completes any interrupted steps and returns the original verdicts.
    """

    def read_source_table(table: str) -> DataFrame:
        df = source.or_empty(table).where(
            _row_set_column(table).isin(*_get_row_sets(table))
        )
        return df.select("*", _row_set_column(table).alias("feed")).selectExpr(
            "*",
            f"to_json(struct({', '.join(df.columns)})) AS line_text",
            "bigint(NULL) AS line_id",
            "string(NULL) AS file_name",
            "string(NULL) AS reason",
            "int(NULL) AS field_no",
        )

    return _initialize_school_tables(
        warehouse,
        lambda: {table: read_source_table(table) for table in SCHOOL_TABLES},
        False,
    )


def load_history_files(
    warehouse: Warehouse, paths: Mapping[str, str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Load the history from headerless files, applying the same rules as ``load_history``.

    ``paths`` maps a subset of ``ROW_SETS`` to file paths. Malformed lines, null keys and keys that
    duplicate an earlier line in the same row set are also rejected. If independently numbered row
    sets of one table have colliding IDs, the IDs are remapped to ``id * 3 + row_set_index``.
    """
    if not paths or not paths.keys() <= ROW_SETS.keys():
        raise ValueError(f"expected files of some of {', '.join(ROW_SETS)}")

    def parse_files() -> dict[str, DataFrame]:
        lines = read_lines(
            warehouse.spark, {ROW_SETS[name]: path for name, path in paths.items()}
        )

        def parse_row_set(table: str, name: str) -> DataFrame:
            df = parse_feed(lines, TABLES[ROW_SETS[name]], dialect)
            df = df.withColumn("feed", F.lit(name))
            if table not in _MULTI_SET_TABLES:
                return df
            renamed_df = df.withColumnsRenamed(
                {"id": TABLES[table].key, "secs": "event_secs"}
            )
            return renamed_df.withColumn(_MULTI_SET_TABLES[table][0], F.lit(name))

        return {
            table: union_by_name(
                (parse_row_set(table, name) for name in _get_row_sets(table)),
                fill_missing=True,
            )
            for table in SCHOOL_TABLES
        }

    return _initialize_school_tables(warehouse, parse_files, True)


@in_own_scope
def _initialize_school_tables(
    warehouse: Warehouse,
    history: Callable[[], Mapping[str, DataFrame]],
    from_files: bool,
) -> DataFrame:
    if HISTORY_LOG not in warehouse:
        if not all(warehouse.or_empty(table).isEmpty() for table in SCHOOL_TABLES):
            raise ValueError("a history can be loaded only into an empty school")
        validated_tables = _validate_history(history(), from_files)
        changes = {}
        for table, df in validated_tables.items():
            accepted_df = df.where(is_accepted()).select(*TABLES[table].fields)
            changes[table] = Replace(
                _assign_unique_ids(accepted_df, table) if from_files else accepted_df
            )
        verdicts = union_by_name(
            (df.withColumn("row_key", F.col(TABLES[table].key).cast("string"))).drop(
                *TABLES[table].fields
            )
            for table, df in validated_tables.items()
        )
        changes[HISTORY_LOG] = Replace(
            verdicts.selectExpr("feed AS row_set", "row_key", "verdict")
        )
        warehouse.commit(changes | quarantined(verdicts, HISTORY_LOG))
    if warehouse.grown_since(LEDGER) is None:
        settle_ledger(warehouse)
    return warehouse[HISTORY_LOG]


def _validate_history(
    history: Mapping[str, DataFrame], check_duplicate_keys: bool
) -> dict[str, DataFrame]:
    validated_tables: dict[str, DataFrame] = {}

    def get_accepted_rows(table: str) -> DataFrame:
        return (
            validated_tables[table].where(is_accepted()).select(*TABLES[table].fields)
        )

    def validate_table(table: str) -> DataFrame:
        layout, df = TABLES[table], history[table]
        parent_keys = {
            parent: get_accepted_rows(parent).select(TABLES[parent].key)
            for parent in layout.parents.values()
        }
        df = validate_lines(
            df, layout, parent_keys | {table: df.select(layout.key).limit(0)}
        )
        if check_duplicate_keys:
            df = reject_duplicate_keys(materialize(df), "feed", layout.key)
        if table == "check_events":
            df = _validate_xp_claims(
                materialize(df), get_accepted_rows("checks"), get_accepted_rows("tasks")
            )
        return materialize(
            df.withColumn("line_text", F.when(~is_accepted(), F.col("line_text")))
        )

    for level in parents_first(list(SCHOOL_TABLES)):
        validated_tables |= zip(
            level,
            map_concurrently(history["peers"].sparkSession, validate_table, level),
            strict=True,
        )
    return validated_tables


def _validate_xp_claims(
    events: DataFrame, checks: DataFrame, tasks: DataFrame
) -> DataFrame:
    is_claim = is_accepted() & (F.col("stage") == XP)
    outcomes = review_outcomes(checks, events.where(is_accepted()))
    claims = with_xp_verdict(events.where(is_claim).drop("verdict"), outcomes, tasks)
    return events.where(~is_claim).unionByName(claims)


def _assign_unique_ids(df: DataFrame, table: str) -> DataFrame:
    key = TABLES[table].key
    row_sets = list(_get_row_sets(table))
    if len(row_sets) == 1 or df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    row_set_index = F.array_position(F.lit(row_sets), _row_set_column(table)) - 1
    return df.withColumn(key, F.col(key) * len(row_sets) + row_set_index)
