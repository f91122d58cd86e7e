"""Data quality checks on stored tables. Each returns its violations, or no rows if it passes."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.exact import MONEY_TOTAL_TYPE
from tillmark.functions.fields import FAILURE, START, SUCCESS, is_full_match
from tillmark.operators.retail.history import PRICE_KEY
from tillmark.operators.school.attendance import PEER_DAY_KEY
from tillmark.operators.school.calls import REVIEW_KEY, find_open_reviews
from tillmark.operators.school.reviews import is_event, filter_stage_events
from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import AUTOTEST, ENTRY, EXIT, P2P, TABLES
from tillmark.scratch import materialize

# Customer format rules: each maps to a column and a regex that must match the entire value.
_NAME_PATTERN = "[A-ZА-ЯЁ][a-zа-яё -]*"
_CUSTOMER_FORMATS = {
    "name": ("customer_name", _NAME_PATTERN),
    "surname": ("customer_surname", _NAME_PATTERN),
    # No repeated group for the domain's labels: a very long address would overflow the stack.
    "email": (
        "customer_primary_email",
        r"[A-Za-z0-9._%+-]+@(?!.*\.\.)[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z0-9-]",
    ),
    "phone": ("customer_primary_phone", r"\+7[0-9]{10}"),
}


def _explode_violations(violations: Mapping[str, Column]) -> Column:
    """Evaluate all rules in one scan, emitting a ``rule`` row each: its name if violated, or null."""
    names = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return F.explode(names).alias("rule")


def find_key_violations(
    table: str, stored: DataFrame, incoming: DataFrame | None = None
) -> DataFrame:
    """Find null or duplicate primary keys, treating ``incoming`` rows as already appended."""
    key = F.col(TABLES[table].key).alias("key")
    keys = stored.select(key, F.lit(True).alias("is_stored"))
    if incoming is not None:
        keys = keys.union(incoming.select(key, F.lit(False)))
    return (
        keys.groupBy("key")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("incoming_rows"),
        )
        .where("key IS NULL OR stored_rows + incoming_rows > 1")
        .select(
            F.lit(table).alias("table_name"),
            F.col("key").cast("string").alias("key_value"),
            "stored_rows",
            "incoming_rows",
        )
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-null foreign key values that match no parent row, with a row count for each.

    All columns that reference the same parent are aggregated together, so each parent is joined
    once and a hot key is reduced to a single row before the join.
    """
    children = defaultdict(list)
    for name, df in tables.items():
        for column, parent in {
            **TABLES[name].parents,
            **TABLES[name].loose_parents,
        }.items():
            children[parent].append((name, column, df))

    def find_orphans_for_parent(parent: str) -> DataFrame:
        names, columns, _ = zip(*children[parent], strict=True)
        foreign_keys = union_by_name(
            df.select(
                F.lit(index).alias("child"), F.col(column).alias("value")
            ).dropna()
            for index, (_, column, df) in enumerate(children[parent])
        )
        parent_keys = tables[parent].select(F.col(TABLES[parent].key).alias("value"))
        return (
            foreign_keys.groupBy("value", "child")
            .agg(F.count("*").alias("row_count"))
            .join(parent_keys, "value", "left_anti")
            .select(
                F.get(F.lit(list(names)), "child").alias("table_name"),
                F.get(F.lit(list(columns)), "child").alias("column_name"),
                F.col("value").cast("string").alias("missing_value"),
                "row_count",
            )
        )

    return union_by_name(find_orphans_for_parent(parent) for parent in children)


def _find_rule_violations(
    table: str, df: DataFrame, rules: Iterable[str], **extra_violations: Column
) -> DataFrame:
    table_spec = TABLES[table]
    violations = {
        name: ~F.expr(table_spec.rules[name]) for name in rules
    } | extra_violations
    return (
        df.select(
            F.lit(table).alias("table_name"),
            table_spec.key,
            _explode_violations(violations),
        )
        .dropna(subset="rule")
        .select(
            "table_name", F.col(table_spec.key).cast("string").alias("row_key"), "rule"
        )
    )


def find_value_violations(
    tasks: DataFrame, events: DataFrame, swipes: DataFrame
) -> DataFrame:
    """Find school rows with out-of-range values, and all root tasks if there is more than one."""
    is_root = F.isnull("parent_task")
    several_roots = is_root & (tasks.agg(F.count_if(is_root)).scalar() > 1)
    return union_by_name(
        [
            _find_rule_violations(
                "tasks", tasks, ["negative_max_xp"], several_roots=several_roots
            ),
            _find_rule_violations(
                "check_events", events, ["negative_xp", "bad_status"]
            ),
            _find_rule_violations("time_tracking", swipes, ["bad_direction"]),
        ]
    )


def find_customer_format_violations(cards: DataFrame) -> DataFrame:
    """Find customers with a malformed name, surname, email or phone on any of their cards."""
    violations = {
        rule: ~is_full_match(*spec) for rule, spec in _CUSTOMER_FORMATS.items()
    }
    return (
        cards.select("customer_id", _explode_violations(violations)).dropna().distinct()
    )


def find_review_protocol_violations(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Find checks that do not have one start and at most one finish per stage, in a valid order."""
    event_filters = {
        "review_starts": is_event(P2P, START),
        "review_finishes": is_event(P2P, SUCCESS, FAILURE),
        "review_passes": is_event(P2P, SUCCESS),
        "test_starts": is_event(AUTOTEST, START),
        "test_finishes": is_event(AUTOTEST, SUCCESS, FAILURE),
    }
    violations = {
        "p2p_starts": "review_starts != 1",
        "p2p_finishes": "review_finishes > 1",
        "autotest_starts": "test_starts > 1 OR (test_starts = 0 AND test_finishes > 0)",
        "autotest_finishes": "test_finishes > 1",
        "autotest_without_pass": "test_starts + test_finishes > 0 AND review_passes = 0",
    }
    counts = (
        filter_stage_events(events)
        .groupBy("check_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in event_filters.items()
            )
        )
    )
    count_violations = (
        checks.join(counts, "check_id", "left")
        .fillna(0, list(event_filters))
        .select(
            "check_id",
            _explode_violations(
                {name: F.expr(sql) for name, sql in violations.items()}
            ),
        )
        .dropna(subset="rule")
    )
    open_reviews = materialize(find_open_reviews(checks, events))
    duplicate_keys = open_reviews.groupBy(*REVIEW_KEY).count().where("count > 1")
    duplicate_reviews = (
        lookup(open_reviews, duplicate_keys, REVIEW_KEY, "left_semi")
        .select("check_id")
        .distinct()
    )
    return count_violations.unionByName(
        duplicate_reviews.withColumn("rule", F.lit("open_twice"))
    )


def find_unpaired_swipe_days(swipes: DataFrame) -> DataFrame:
    """Find days on which a peer's entry and exit counts differ."""
    return (
        swipes.dropna(subset=list(PEER_DAY_KEY))
        .groupBy(*PEER_DAY_KEY)
        .agg(
            F.count_if(F.col("direction") == ENTRY).alias("entries"),
            F.count_if(F.col("direction") == EXIT).alias("exits"),
        )
        .where("entries != exits")
    )


def find_receipt_mismatches(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Find purchases with no lines, a null amount, or a total that differs from their lines' sum."""
    receipts = lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        F.count("sku_summ").alias("known_amounts"),
        F.sum("sku_summ").cast(MONEY_TOTAL_TYPE).alias("lines_summ"),
    )
    problem = (
        F.when(F.isnull("line_count"), "no_lines")
        .when(
            F.expr("transaction_summ IS NULL OR known_amounts < line_count"),
            "missing_amount",
        )
        .when(F.expr("transaction_summ != lines_summ"), "mismatch")
    )
    return (
        transactions.join(receipts, "transaction_id", "left")
        .select(
            "transaction_id",
            problem.alias("problem"),
            "transaction_summ",
            F.zeroifnull("line_count").alias("line_count"),
            "lines_summ",
        )
        .dropna(subset="problem")
    )


def find_price_gaps(
    transactions: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find products sold in a store with a missing or duplicate price, and the sales affected."""
    store_transactions = transactions.dropna(subset="transaction_store_id")
    sales = (
        lookup(lines.dropna(subset="sku_id"), store_transactions, ["transaction_id"])
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sku_summ").cast(MONEY_TOTAL_TYPE).alias("gross_summ"),
        )
    )
    return (
        sales.join(prices.groupBy(*PRICE_KEY).count(), list(PRICE_KEY), "left")
        .select(
            *PRICE_KEY,
            F.zeroifnull("count").alias("price_rows"),
            "line_count",
            "gross_summ"
        )
        .where("price_rows != 1")
    )
