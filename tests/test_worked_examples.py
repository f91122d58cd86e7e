"""Test queries against hand-calculated results on three small synthetic datasets.

The rows cover boundary cases of the rules. No expected value is derived from a query or its SQL.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import EMPTY_TABLES, collect_sorted_rows, write_tables
from tillmark.queries import QUERIES
from tillmark.queries.standard import ANALYSIS_DATE
from tillmark.session import map_concurrently


def days_ago(days):
    return ANALYSIS_DATE - timedelta(days=days)


def march_date(day):
    return date(2023, 3, day)


GREEN, BLACK, RYE, SALT, UNPRICED = range(1, 6)
# Format: (customer, days ago, total, lines), where each line is (product, gross, discount).
PURCHASES = [
    # Tea is bought every 13 days, with a churn rate of exactly 3 and a discount of exactly 15%.
    # Bread has a 7% discount. The average total of 10.10 gives a target of exactly 11.615.
    (1, 69, 10, [(GREEN, 100, 15), (RYE, 100, 7)]),
    (1, 56, 10, [(GREEN, 100, 0), (SALT, 2, 0), (UNPRICED, 9, 0)]),
    (1, 43, 10, [(GREEN, 100, 0)]),
    (1, 30, "10.4", [(GREEN, 100, 0), (RYE, 100, 0)]),
    # Two purchases share a timestamp on the latest date in the dataset, giving a frequency of 0.
    (2, 1, 20, [(BLACK, 180, 27)]),
    (2, 1, None, [(BLACK, 180, 0)]),
    # The latest purchase is exactly 200 days old, and two purchases tie for 100th most recent.
    *((3, days, 10, [(RYE, 100, 0), (SALT, 2, 0)]) for days in range(200, 300)),
    (3, 299, 111, [(RYE, 100, 0), (SALT, 2, 0)]),
    (3, 301, 1000, [(RYE, 100, 50), (SALT, 2, 0)]),
]
RETAIL_TABLES = {
    "cards": [(customer, customer) for customer in (1, 2, 3)],
    "product_grid": [
        (GREEN, "Green", 1, "Tea"),
        (BLACK, "Black", 1, "Tea"),
        (RYE, "Rye", 2, "Bread"),
        (SALT, "Salt", 3, "Spice"),
        (UNPRICED, "Mug", 4, "Ware"),
    ],
    # 30% of the margin on black tea is exactly 15% of its price.
    "store_prices": [
        (0, GREEN, 20, 100),
        (0, BLACK, 90, 180),
        (0, RYE, 40, 100),
        (0, SALT, 1, 2),
    ],
    "card_transactions": [
        (transaction_id, customer, total, days_ago(days), 0)
        for transaction_id, (customer, days, total, _) in enumerate(PURCHASES)
    ],
    "receipt_lines": [
        (transaction_id, sku, 1, gross, gross - discount, discount)
        for transaction_id, (*_, lines) in enumerate(PURCHASES)
        for sku, gross, discount in lines
    ],
}
CAMPAIGN_PERIOD = datetime(2022, 9, 1), datetime(2022, 10, 1)
EXPECTED_PERIODS = [
    (1, 1, days_ago(69), days_ago(30), 4, 10.0, 0.15),
    (1, 2, days_ago(69), days_ago(30), 2, 20.0, 0.07),
    (2, 1, days_ago(1), days_ago(1), 2, 0.5, 0.15),
    (3, 2, days_ago(301), days_ago(200), 102, 1.0, 0.5),
]
BREAD_AT_5 = (2, "Bread", 5)
TEA_AT_15 = (1, "Tea", 15)
TARGET = Decimal("11.62")


def make_expected_offer_book(group_id, discount_pct):
    return [
        (1, "average_check", group_id, None, TARGET, None, discount_pct, 2),
        (1, "cross_sell", 1, BLACK, None, None, 15, 2),
        (1, "visit_frequency", group_id, None, None, 4, discount_pct, 2),
        (2, "average_check", 1, None, 23, None, 15, None),
        (2, "visit_frequency", 1, None, None, None, 15, None),
    ]


EXPECTED_RETAIL_RESULTS = {
    "periods_view": EXPECTED_PERIODS,
    "periods_view_spec": sorted(
        [
            *EXPECTED_PERIODS,
            (1, 3, days_ago(56), days_ago(56), 1, 1.0, 0.0),
            (3, 3, days_ago(301), days_ago(200), 102, 1.0, 0.0),
        ]
    ),
    "customer_groups": [
        *((1, group_id, 1) for group_id in (1, 2, 3, 4)),
        (2, 1, 1),
        (3, 2, 1),
        (3, 3, 1),
    ],
    "group_margin_period": [(1, 1, 305), (1, 2, 113), (2, 1, 153), (3, 2, 60)],
    "group_margin_last_n": [
        (1, 1, 305, 305),
        (1, 2, 113, 113),
        (2, 1, 153, 153),
        (3, 2, 3000, 6000),
    ],
    "segment_migration": [(-1, 0, 1), (-1, 2, 1), (3, 12, 1)],
    "segment_group_margin": [
        (0, 1, 1, 2, 333, 153),
        (2, 1, 1, 4, 385, 305),
        (2, 2, 1, 2, 193, 113),
        (2, 3, 1, 1, 2, 1),
        (12, 2, 1, 102, 10_150, 6070),
        (12, 3, 1, 102, 204, 102),
    ],
    "best_margin_sku": [
        (0, 1, BLACK, 90, 180),
        (0, 2, RYE, 60, 100),
        (0, 3, SALT, 1, 2),
    ],
    "sku_share_in_group": [
        (GREEN, 1, 4, 6, 4 / 6),
        (BLACK, 1, 2, 6, 2 / 6),
        (RYE, 2, 104, 104, 1.0),
        (SALT, 3, 103, 103, 1.0),
        (UNPRICED, 4, 1, 1, 1.0),
    ],
    "target_check_last_n": [(1, 11.615, 11.615), (2, 23.0, 23.0), (3, 12.65, 12.6615)],
    "reward_candidates": [
        (1, 1, 4 / 7, 3.0, 0.25, 0.15, 76.25, 1),
        (1, 2, 2 / 7, 1.5, 0.5, 0.07, 56.5, 2),
        (2, 1, 1.0, 2.0, 0.5, 0.15, 76.5, 1),
        (3, 2, 0.5, 200.0, 1 / 102, 0.5, 6070 / 102, 1),
    ],
    "reward_group": [(1, *BREAD_AT_5), (2, *TEA_AT_15)],
    "reward_group_spec": [(1, *TEA_AT_15), (2, *TEA_AT_15)],
    "cross_sell_groups": [(1, 1, 1, 0)],
    "offer_average_check_by_period": [(1, TARGET, *BREAD_AT_5)],
    "offer_average_check_by_period_spec": [
        (1, TARGET, *TEA_AT_15),
        (2, 23, *TEA_AT_15),
    ],
    "offer_average_check_last_n": [(1, TARGET, *BREAD_AT_5), (2, 23, *TEA_AT_15)],
    "offer_visit_frequency": [
        (1, *CAMPAIGN_PERIOD, 4, *BREAD_AT_5),
        (2, *CAMPAIGN_PERIOD, None, *TEA_AT_15),
    ],
    "offer_cross_sell": [(1, 1, BLACK, "Black", 15)],
    "retail_offer_run": make_expected_offer_book(2, 5),
    "retail_offer_run_spec": make_expected_offer_book(1, 15),
}

K2, K3, K4 = "K2_text+", "K3_ledger", "K4_grids"
REVIEWED = [("p2p", "Success")]
TESTED = [("p2p", "Success"), ("autotest", "Start")]
# Format: (peer, task, day, events after the review starts). Integer events are XP amounts.
CHECKS = [
    ("ann", K2, 9, [*REVIEWED, 100, 20]),
    ("ann", K3, 10, [*TESTED, ("autotest", "Success"), 50]),
    ("ann", K4, 11, [*TESTED, ("autotest", "Failure"), 30]),
    ("ann", K4, 14, REVIEWED),
    ("bob", K3, 9, [*REVIEWED, 180]),
    ("bob", K2, 10, [*TESTED, ("autotest", "Success")]),
    ("bob", K2, 10, REVIEWED),
    ("bob", K2, 10, REVIEWED),
    ("bob", "DB7", 10, [("p2p", "Failure")]),
    ("bob", "NET1_a", 10, []),
    ("cy", "DBA1_backups", 10, []),
]
# Format: (peer, day, seconds since midnight, direction).
SWIPES = [
    *(("ann", 11, 43_199, 1), ("ann", 11, 44_199, 2), ("cy", 11, 63_000, 1)),
    *(("bob", 11, 43_200, 1), ("bob", 11, 43_700, 2)),
    *(("bob", 11, 63_000, 1), ("bob", 11, 63_500, 2)),
    *(("ann", 2, 62_999, 1), ("ann", 2, 62_999, 1), ("ann", 2, 70_000, 2)),
    *(("ann", 1, 100, 2), ("ann", 12, 100, 2)),
]
FRIENDS = [
    ("ann", "bob"),
    ("ann", "bob"),
    ("cy", "ann"),
    ("cy", "cy"),
    ("cy", "stranger"),
]
SCHOOL_TABLES = {
    "peers": [
        ("ann", date(2000, 3, 11)),
        ("bob", date(1999, 3, 10)),
        ("cy", date(2001, 7, 7)),
    ],
    "tasks": [(K2,), (K3, K2), (K4, K3), ("DB7",)],
    "checks": [
        (check_id, peer, task, march_date(day))
        for check_id, (peer, task, day, _) in enumerate(CHECKS)
    ],
    # Every review starts shortly before midnight and ends ten minutes later.
    "check_events": [
        (
            (10 * check_id + step, check_id, "xp", None, None, None, event)
            if isinstance(event, int)
            else (
                10 * check_id + step,
                check_id,
                event[0],
                "cy",
                event[1],
                200 if step else 86_000,
            )
        )
        for check_id, (*_, events) in enumerate(CHECKS)
        for step, event in enumerate([("p2p", "Start"), *events])
    ],
    "peer_links": [
        *((link_id, "friend", *pair) for link_id, pair in enumerate(FRIENDS)),
        (9, "points", "ann", "bob", 3),
    ],
    "time_tracking": [
        (swipe_id, peer, march_date(day), *rest)
        for swipe_id, (peer, day, *rest) in enumerate(SWIPES)
    ],
}
EXPECTED_SCHOOL_RESULTS = {
    "passed_tasks_xp": [
        (2, "ann", "K2", 100),
        (3, "ann", "K2", 20),
        (14, "ann", "K3", 50),
        (42, "bob", "K3", 180),
    ],
    "review_success_rate": [("code", 66, 33), ("spec", 77, 22)],
    "top_task_per_day": [
        (march_date(day), *top_task)
        for day, *top_task in [
            (9, K2, 1),
            (9, K3, 1),
            (10, K2, 3),
            (11, K4, 1),
            (14, K4, 1),
        ]
    ],
    "last_review_duration": [(8, 600)],
    "block_overlap": [(0, 0, 33, 66)],
    "birthday_reviews": [("code", 66, 33), ("spec", 33, 66)],
    "total_xp": [("ann", 180), ("bob", 180)],
    "max_xp_peer": [("ann", 180)],
    "passed_two_not_third": [("code", "ann"), ("code", "bob"), ("spec", "bob")],
    "most_tasks_peer": [("code", "bob", 4), ("spec", "ann", 3)],
    "most_friends": [
        *(("code", 1, "cy", 3), ("code", 2, "ann", 2), ("code", 3, "bob", 0)),
        *(("spec", 1, "ann", 2), ("spec", 2, "cy", 2), ("spec", 3, "bob", 1)),
    ],
    "stayed_all_day": [("ann", 2), ("cy", 1)],
    "longest_presence": [("ann", 1000)],
    "last_arrival": [("bob", 63_000)],
    "early_arrivers": [("ann", 3)],
    "frequent_leavers": [("code", "ann", 2), ("code", "bob", 2)],
    "early_entries_by_month": [
        ("code", "March", 4, 25),
        ("spec", "July", 1, 0),
        ("spec", "March", 4, 25),
    ],
    "peer_scorecard": [
        ("ann", 3, 1, 0, 180, 1, 3, 2, 2),
        ("bob", 4, 1, 1, 180, 1, -3, 1, 1),
        ("cy", 0, 0, 1, 0, 3, 0, 2, 1),
    ],
    "task_prerequisite_gaps": [("bob", K3, march_date(9), 1, K2)],
    "task_funnel": [
        ("DB7", 2, 1, 0, None, None),
        (K2, 1, 2, 2, 1.0, 0),
        (K3, 0, 2, 2, 1.0, 0),
        (K4, 1, 1, 1, 2.0, 3),
    ],
}

INVALID_EVENTS = [
    *(
        (1, "p2p", "ann", "Start"),
        (2, "p2p", "ann", "Start"),
        (3, "p2p", "Ann", "Start"),
    ),
    *(
        (4, "p2p", "ann", "Failure"),
        (4, "p2p", "ann", "Failure"),
        (4, "p2p", "ann", "start"),
    ),
    *((4, "autotest", None, "Success"), (4, "autotest", None, "Failure")),
    *((9, "xp", None, None, None, -1), (9, "xp", None, None, None, 0)),
]
INVALID_TABLES = {
    "cards": [
        (1, 1, "Ёлка", "Van der-berg", "a.b+c@post.example", "+70001112233"),
        (2, 2, "Anna-Maria", "", "a@b", "+70001112233\n"),
        (3, None, "nobody"),
    ],
    "product_grid": [(1,), (2,)],
    "store_prices": [(0, 1, 1, 2), (0, 2, 1, 2), (0, 2, None, None)],
    "card_transactions": [
        (transaction_id, card_id, total, None, 0)
        for transaction_id, (card_id, total) in enumerate(
            [(1, 10), (None, "5.000001"), (7, 5), (7, 5)]
        )
    ],
    "receipt_lines": [
        (0, 1, 1, 5),
        (0, 2, 1, 5),
        (1, 8, 1, 5),
        (2, 2, 1, None),
        (6, 2, 1, 5),
    ],
    "peers": [("ann",)],
    "tasks": [("root", None, 0), ("other root", None, -1), ("stray", "gone", None)],
    "checks": [(check_id, "ann", "root") for check_id in (1, 2, 3, 4)],
    "check_events": [
        (event_id, *event) for event_id, event in enumerate(INVALID_EVENTS)
    ],
    "time_tracking": [
        (swipe_id, "ann", march_date(day), 0, direction)
        for swipe_id, (day, direction) in enumerate(
            [(1, 1), (1, 2), (1, 3), (2, 1), (2, 1), (2, 2)]
        )
    ],
    "import_lines": [
        (1, "drop.txt", "cards", "001\t1\t\t\t\t"),
        (2, "drop.txt", "cards", "2"),
        (3, "drop.txt", "peers", "\\N \\N"),
        (4, "drop.txt", "peers", "Ann \\N"),
    ],
}
EXPECTED_DQ_RESULTS = {
    "dq_primary_keys": [("cards", "1", 1, 1), ("peers", None, 0, 1)],
    "dq_foreign_keys": [
        ("card_transactions", "customer_card_id", "7", 2),
        ("check_events", "check_id", "9", 2),
        ("check_events", "checking_peer", "Ann", 1),
        ("receipt_lines", "sku_id", "8", 1),
        ("receipt_lines", "transaction_id", "6", 1),
        ("tasks", "parent_task", "gone", 1),
    ],
    "dq_value_rules": [
        ("check_events", "5", "bad_status"),
        ("check_events", "8", "negative_xp"),
        ("tasks", "other root", "negative_max_xp"),
        ("tasks", "other root", "several_roots"),
        ("tasks", "root", "several_roots"),
        ("time_tracking", "2", "bad_direction"),
    ],
    "dq_customer_formats": [
        (2, rule) for rule in ("email", "name", "phone", "surname")
    ],
    "dq_review_protocol": [
        *((1, "open_twice"), (2, "open_twice")),
        *((4, f"autotest_{rule}") for rule in ("finishes", "starts", "without_pass")),
        *((4, "p2p_finishes"), (4, "p2p_starts")),
    ],
    "dq_attendance_protocol": [("ann", march_date(2), 2, 1)],
    "dq_receipt_totals": [
        (1, "mismatch", Decimal("5.000001"), 1, 5),
        (2, "missing_amount", 5, 1, None),
        (3, "no_lines", 5, 0, None),
    ],
    "dq_price_coverage": [(0, 2, 2, 2, 5), (0, 8, 0, 1, 5)],
}

EXPECTED_RESULTS = (
    EXPECTED_RETAIL_RESULTS | EXPECTED_SCHOOL_RESULTS | EXPECTED_DQ_RESULTS
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Collect all query results concurrently, since a single query leaves most cores idle."""
    input_dirs = {}
    for tables, query_names in [
        (RETAIL_TABLES, EXPECTED_RETAIL_RESULTS),
        (SCHOOL_TABLES, EXPECTED_SCHOOL_RESULTS),
        (INVALID_TABLES, EXPECTED_DQ_RESULTS),
    ]:
        all_tables = EMPTY_TABLES | tables
        input_dirs |= dict.fromkeys(
            query_names, write_tables(tmp_path_factory.mktemp("worked"), **all_tables)
        )

    def run_query(name):
        return name, collect_sorted_rows(QUERIES[name](spark, input_dirs[name]))

    return dict(map_concurrently(spark, run_query, input_dirs))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(results, name):
    assert results[name] == [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in EXPECTED_RESULTS[name]
    ]
