"""Explicit schemas for every table and feed. Schemas are never inferred from the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tillmark.functions.fields import (
    AMOUNT,
    CLOCK,
    DATE,
    INT,
    LONG,
    STATUS,
    STATUSES,
    TEXT,
    TIMESTAMP,
    FieldType,
)

# Values of check_events.stage, peer_links.kind and time_tracking.direction.
P2P, AUTOTEST, XP = "p2p", "autotest", "xp"
FRIEND = "friend"
RECOMMENDATION = "recommendation"
POINTS = "points"
ENTRY, EXIT = 1, 2


@dataclass(frozen=True)
class TableSchema:
    """The fields of a table or feed in file order, and the constraints on its rows.

    ``parents`` maps each foreign key column to the table it references. ``loose_parents`` are
    foreign keys that are audited but not enforced on load. ``rules`` maps a violation name to the
    SQL condition that valid rows satisfy; as with a SQL CHECK constraint, a null result passes.

    The warehouse partitions files by ``partitioned_by`` or buckets them by ``bucket_by``. For
    ``clustered`` tables it exposes the bucketing to Spark's planner so joins avoid a shuffle.
    """

    name: str
    fields: Mapping[str, FieldType]
    delimiter: str
    key: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)
    loose_parents: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: str | None = None
    bucket_by: Sequence[str] = ()
    clustered: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {field_type.sql_type}" for name, field_type in self.fields.items()
        )

    def columns_of(self, *field_types: FieldType) -> list[str]:
        return [
            name
            for name, field_type in self.fields.items()
            if field_type in field_types
        ]


def _index_by_name(*schemas: TableSchema) -> dict[str, TableSchema]:
    return {schema.name: schema for schema in schemas}


RETAIL_TABLES = _index_by_name(
    TableSchema(
        "cards",
        {
            "customer_card_id": LONG,
            "customer_id": LONG,
            "customer_name": TEXT,
            "customer_surname": TEXT,
            "customer_primary_email": TEXT,
            "customer_primary_phone": TEXT,
        },
        delimiter="\t",
        key="customer_card_id",
        bucket_by=["customer_card_id"],
    ),
    TableSchema(
        "product_grid",
        {"sku_id": LONG, "sku_name": TEXT, "group_id": LONG, "group_name": TEXT},
        delimiter="\t",
        key="sku_id",
    ),
    TableSchema(
        "store_prices",
        {
            "transaction_store_id": LONG,
            "sku_id": LONG,
            "sku_purchase_price": AMOUNT,
            "sku_retail_price": AMOUNT,
        },
        delimiter="\t",
        parents={"sku_id": "product_grid"},
        bucket_by=["sku_id"],
    ),
    TableSchema(
        "card_transactions",
        {
            "transaction_id": LONG,
            "customer_card_id": LONG,
            "transaction_summ": AMOUNT,
            "transaction_datetime": TIMESTAMP,
            "transaction_store_id": LONG,
        },
        delimiter="\t",
        key="transaction_id",
        parents={"customer_card_id": "cards"},
        bucket_by=["transaction_id"],
        clustered=True,
    ),
    TableSchema(
        "receipt_lines",
        {
            "transaction_id": LONG,
            "sku_id": LONG,
            "sku_amount": AMOUNT,
            "sku_summ": AMOUNT,
            "sku_summ_paid": AMOUNT,
            "sku_discount": AMOUNT,
        },
        delimiter="\t",
        parents={"transaction_id": "card_transactions", "sku_id": "product_grid"},
        bucket_by=["transaction_id"],
        clustered=True,
    ),
)

# Default settings for the retail views, used unless overridden.
RETAIL_SETTINGS = _index_by_name(
    TableSchema("analysis_date", {"analysis_date": TIMESTAMP}, delimiter="\t"),
    TableSchema(
        "segments",
        {
            "customer_segment": INT,
            "customer_average_check_segment": TEXT,
            "customer_frequency_segment": TEXT,
            "customer_churn_segment": TEXT,
        },
        delimiter="\t",
    ),
)

SCHOOL_TABLES = _index_by_name(
    TableSchema(
        "peers",
        {"nickname": TEXT, "birthday": DATE},
        delimiter=" ",
        key="nickname",
        bucket_by=["nickname"],
    ),
    TableSchema(
        "tasks",
        {"title": TEXT, "parent_task": TEXT, "max_xp": LONG},
        delimiter=" ",
        key="title",
        loose_parents={"parent_task": "tasks"},
        rules={"negative_max_xp": "max_xp >= 0"},
    ),
    TableSchema(
        "checks",
        {"check_id": LONG, "peer": TEXT, "task": TEXT, "check_date": DATE},
        delimiter=" ",
        key="check_id",
        parents={"peer": "peers"},
        loose_parents={"task": "tasks"},
        bucket_by=["check_id"],
    ),
    TableSchema(
        "check_events",
        {
            "event_id": LONG,
            "check_id": LONG,
            "stage": TEXT,
            "checking_peer": TEXT,
            "status": STATUS,
            "event_secs": CLOCK,
            "xp_amount": LONG,
        },
        delimiter=" ",
        key="event_id",
        parents={"check_id": "checks", "checking_peer": "peers"},
        rules={
            "bad_stage": f"stage IS NOT NULL AND stage IN {(P2P, AUTOTEST, XP)}",
            "bad_status": f"status IN {STATUSES}",
            "negative_xp": "xp_amount >= 0",
        },
        bucket_by=["check_id"],
    ),
    TableSchema(
        "peer_links",
        {
            "link_id": LONG,
            "kind": TEXT,
            "peer1": TEXT,
            "peer2": TEXT,
            "points_amount": LONG,
        },
        delimiter=" ",
        key="link_id",
        parents={"peer1": "peers", "peer2": "peers"},
        rules={
            "bad_kind": f"kind IS NOT NULL AND kind IN {(FRIEND, RECOMMENDATION, POINTS)}"
        },
    ),
    TableSchema(
        "time_tracking",
        {
            "record_id": LONG,
            "peer": TEXT,
            "visit_date": DATE,
            "visit_secs": CLOCK,
            "direction": INT,
        },
        delimiter=" ",
        key="record_id",
        parents={"peer": "peers"},
        rules={"bad_direction": f"direction IN {(ENTRY, EXIT)}"},
        partitioned_by="visit_date",
    ),
)

# Normalised OLTP source tables for cards, products, events and links.
# They are loaded like any other table, then denormalised into the tables above.
NORMALISED_TABLES = _index_by_name(
    TableSchema(
        "people",
        {
            "customer_id": LONG,
            "customer_name": TEXT,
            "customer_surname": TEXT,
            "customer_primary_email": TEXT,
            "customer_primary_phone": TEXT,
        },
        delimiter="\t",
        key="customer_id",
    ),
    TableSchema(
        "card_holders",
        {"customer_card_id": LONG, "customer_id": LONG},
        delimiter="\t",
        key="customer_card_id",
        parents={"customer_id": "people"},
    ),
    TableSchema(
        "sku_groups",
        {"group_id": LONG, "group_name": TEXT},
        delimiter="\t",
        key="group_id",
    ),
    TableSchema(
        "skus",
        {"sku_id": LONG, "sku_name": TEXT, "group_id": LONG},
        delimiter="\t",
        key="sku_id",
        parents={"group_id": "sku_groups"},
    ),
    TableSchema(
        "review_log",
        {
            "id": LONG,
            "check_id": LONG,
            "checking_peer": TEXT,
            "status": STATUS,
            "secs": CLOCK,
        },
        delimiter=" ",
        key="id",
        parents={"check_id": "checks", "checking_peer": "peers"},
    ),
    TableSchema(
        "autotest_log",
        {"id": LONG, "check_id": LONG, "status": STATUS, "secs": CLOCK},
        delimiter=" ",
        key="id",
        parents={"check_id": "checks"},
    ),
    TableSchema(
        "xp_log",
        {"id": LONG, "check_id": LONG, "xp_amount": LONG},
        delimiter=" ",
        key="id",
        parents={"check_id": "checks"},
        rules={"negative_xp": "xp_amount >= 0"},
    ),
    *(
        TableSchema(
            name,
            {"id": LONG, "peer1": TEXT, "peer2": TEXT, **extra_fields},
            delimiter=" ",
            key="id",
            parents={"peer1": "peers", "peer2": "peers"},
        )
        for name, extra_fields in (
            ("friends", {}),
            ("recommendations", {}),
            ("transfers", {"points_amount": LONG}),
        )
    ),
)

TABLES = RETAIL_TABLES | RETAIL_SETTINGS | SCHOOL_TABLES | NORMALISED_TABLES

# Requests to record an event. They are applied to existing tables rather than appended as rows.
REVIEW_CALLS = TableSchema(
    "p2p_calls",
    {
        "checking_peer": TEXT,
        "peer": TEXT,
        "task": TEXT,
        "status": STATUS,
        "check_date": DATE,
        "event_secs": CLOCK,
    },
    delimiter=" ",
)
AUTOTEST_CALLS = TableSchema(
    "autotest_calls",
    {"peer": TEXT, "task": TEXT, "status": STATUS, "event_secs": CLOCK},
    delimiter=" ",
)

# Daily feeds. Any other table can be loaded explicitly by name.
RETAIL_FEEDS = ("cards", "store_prices", "card_transactions", "receipt_lines")
SCHOOL_FEEDS = ("peers", "peer_links", "time_tracking")
FEEDS = _index_by_name(
    *(TABLES[name] for name in RETAIL_FEEDS + SCHOOL_FEEDS),
    REVIEW_CALLS,
    AUTOTEST_CALLS,
)

# Raw lines from delimited files, staged for loading; line_id is the arrival order.
IMPORT_LINES = TableSchema(
    "import_lines",
    {"line_id": LONG, "file_name": TEXT, "feed": TEXT, "line_text": TEXT},
    delimiter="\t",
    key="line_id",
)

STORED_TABLES = TABLES | _index_by_name(IMPORT_LINES)


def table_layout(name: str) -> TableSchema:
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return TABLES[name]
