"""Generate small random tables with many ties, nulls, duplicates and boundary values.

All names, addresses and corrupted lines are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

CUTOFF = datetime(2022, 8, 31, 12)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "\\N",
        "\\",
        "\\\\n",
        "end\\",
        "\\B\\D",
        '"',
        '""',
        'say "hi", ok',
        ",",
    ),
    *("a\tb", "a\nb", "a\r\nb", "\r", "#hash", "\ufeffmark", "nul\x00"),
    *("Ёж", "\U0001f600", "x" * 9000),
]
NAMES = [
    "Ada",
    "Ёлка",
    "Anna-maria",
    "Anna-Maria",
    "Van der",
    "ada",
    "Ada\n",
    "A",
    *EDGE_CASE_TEXTS[:6],
]
EMAILS = [
    "a.b+c@post.example",
    "a@b",
    "a@b..example",
    "a@.example",
    "a@b.example.",
    "@b.example",
]
PHONES = [
    "+70001112233",
    "+7000111223",
    "80001112233",
    "+70001112233\n",
    "+7٠٠٠1112233",
]

NICKNAMES = ["ann", "Ann", "bob", "cy", "dee", "eve", "fay", "gil"]
NICKNAMES += ["яна", "two words", "\ufeffz", ""]
TASKS = [
    ("K1_intro", None, 100),
    ("K2_text+", "K1_intro", 100),
    ("K3_ledger", "K2_text+", 200),
    ("K4_grids", "K3_ledger", 100),
    ("KX1_shapes", "K4_grids", None),
    ("DB7", "K2_text+", 0),
    ("DBA1_backups", "gone", -100),
    ("NET1_a_b", None, 100),
    ("RING1_a", "RING2_b", 100),
    ("RING2_b", "RING1_a", 100),
    ("TAIL", "RING2_b", 100),
    ("_self", "_self", 100),
]
INVALID_FIELD_VALUES = [
    *("", "\\N", "\\N", "\\n", "+1", "1.", ".5", "1,5", "1e3", "007", "-0"),
    *("٣", "1\n", "start", "3"),
    *(
        "9223372036854775808",
        "2147483648",
        "999999999999.9999995",
        "-0.0000005",
        "1.2345675",
    ),
    *(
        "2023-02-29",
        "2024-02-29",
        "2023-3-1",
        "24:00:00",
        "7:05:09",
        "07:5:09",
        "23:59:60",
    ),
    *(
        "31.04.2022 1:00:00",
        "2022.09-01 1:00:00",
        "2022-09-01T01:00:00",
        "2022-09-01 24:00:00",
    ),
]


class _RandomDataGenerator(Random):
    def pick(self, values, null_rate=0.03):
        return None if self.random() < null_rate else self.choice(values)

    def row(self, *columns):
        return tuple(map(self.pick, columns))

    def ids(self, count):
        return self.sample(range(count * 2), count)


def _generate_retail_tables(rng):
    # Whole-day offsets from the cutoff cause frequent ties; one timestamp falls in a DST gap.
    timestamps = [
        CUTOFF - timedelta(days=days)
        for days in (*range(-4, 30), 184, 200, 201, 400, 700)
    ]
    timestamps += [CUTOFF + timedelta(microseconds=1), datetime(2022, 3, 13, 2, 30)]
    timestamps += [datetime(2020, 10, 10), datetime(2022, 9, 4)]
    card_ids = rng.ids(90)
    transaction_ids = rng.ids(900)
    skus = list(range(30))
    cards = [
        (card_id, rng.pick(range(60)), *rng.row(NAMES, NAMES, EMAILS, PHONES))
        for card_id in card_ids
    ]
    cards[0] = (card_ids[0], 0, "Ada", "Ada", "a@" + "b." * 20_000 + "example", None)
    skewed_card_ids = card_ids + card_ids[:1] * 45 + [-1, -2]
    totals = [10, 10, 20, 30, -10, "0.1", "0.000001", "999999999999.999999"]
    transactions = [
        (key, *rng.row(skewed_card_ids, totals, timestamps, range(3)))
        for key in transaction_ids
    ]
    products = [
        (sku, *rng.row(EDGE_CASE_TEXTS, range(-1, 8), EDGE_CASE_TEXTS)) for sku in skus
    ]
    products[1] = (1, "ungrouped", None, None)
    referenced_skus = [*skus, 99]
    costs = [0, 10, 50, "33.333333"]
    retail_prices = [100, 100, 60, 0, -5]
    prices = [
        rng.row(range(3), referenced_skus, costs, retail_prices) for _ in range(150)
    ]
    lines = []
    for _ in range(2200):
        gross = rng.pick([100] * 30 + [300, 300, 0, -100])
        discount = rng.pick(
            [0] * 22 + ["0.4", "0.5", 5, "14.999999", 15, "15.000001", 30, -5]
        )
        paid = rng.pick([Decimal(gross or 0) - Decimal(discount or 0)])
        leading_fields = rng.row(
            [*transaction_ids, -1, -2, -3], referenced_skus, [1, 1, 2, "0.333333", -1]
        )
        lines.append((*leading_fields, gross, paid, discount))
    return {
        "cards": cards,
        "card_transactions": transactions,
        "product_grid": products,
        "store_prices": prices + prices[:10],
        "receipt_lines": lines + lines[:80],
    }


def _generate_school_tables(rng):
    names = [*NICKNAMES, "ann", "ann", "stranger"]
    titles = [title for title, _, _ in TASKS + TASKS[:4] * 3] + ["K9_unknown"]
    days = [date(2023, 3, day) for day in (1, 2, 3, 4, 5, 6, 10, 10, 11, 11, 12)]
    days.append(date(2020, 2, 29))
    times = [0, 100, 700, 701, 5000, 43199, 43200, 62999, 63000, 86399, 90000, -61]
    birthdays = [
        date(2000, 2, 29),
        date(1999, 3, 1),
        date(2001, 3, 11),
        date(1990, 7, 7),
    ]
    checks = [(key, *rng.row(names, titles, days)) for key in rng.ids(260)]
    events = []
    for check_id in [key for key, *_ in checks] + [-1, None]:
        base_events = rng.choice(
            [[("p2p", "Start"), ("p2p", "Success")]] * 8
            + [[("p2p", "Start")]] * 3
            + [[("p2p", "Success"), ("autotest", "Start"), ("autotest", "Success")], []]
        )
        statuses = ["Start", "Start", "Success", "Failure", "success", ""]
        noise = [
            (rng.choice(["p2p", "autotest"]), rng.pick(statuses)) for _ in range(3)
        ]
        for stage, status in base_events + noise[: rng.choice([0, 0, 0, 1, 3])]:
            events.append(
                (check_id, stage, rng.pick(names[:3]), status, rng.pick(times), None)
            )
        for _ in range(rng.choice([0, 1, 2, 3, 3, 3])):
            events.append(
                (
                    check_id,
                    "xp",
                    None,
                    None,
                    None,
                    rng.pick([-1, 79, 80, 100, 160, 201]),
                )
            )
    link_types = ["friend", "recommendation", "recommendation", "points", "points"]
    return {
        "peers": [(name, rng.pick(birthdays, 0.1)) for name in [*NICKNAMES, "idle"]],
        "tasks": TASKS,
        "checks": checks,
        "check_events": [
            (key, *events[i]) for i, key in enumerate(rng.ids(len(events)))
        ],
        "peer_links": [
            (key, rng.choice(link_types), *rng.row(names, names, [-2, 0, 1, 1, 3]))
            for key in rng.ids(130)
        ],
        "time_tracking": [
            (key, *rng.row(names, days, times, [1, 1, 1, 2, 2, 2, 3]))
            for key in rng.ids(600)
        ],
    }


def _format_field(rng, value):
    if isinstance(value, datetime):
        return value.strftime(
            rng.choice(["%d.%m.%Y", "%Y-%m-%d", "%Y.%m.%d"]) + " %-H:%M:%S"
        )
    return "\\N" if value is None else str(value)


def _generate_import_lines(rng, tables):
    """Generate feed lines from stored rows with some new keys; corrupt a field in 1 of 6 lines."""
    new_keys = range(-12, 4)
    names = ["ann", "Ann", "bob", "new", "stranger"]
    titles = ["K1_intro", "K2_text+"]
    statuses = ["Start", "Start", "Success", "Failure"]
    link_types = ["friend", "points", "foe"]

    def sample_row(table, *overrides):
        stored_row = rng.choice(tables[table])
        return (*rng.row(*overrides), *stored_row[len(overrides) :])

    row_factories = {
        "cards": lambda: sample_row("cards", new_keys),
        "store_prices": lambda: sample_row("store_prices", range(3), [*range(30), 99]),
        "card_transactions": lambda: sample_row(
            "card_transactions", range(-25, 4), range(-14, 20)
        ),
        "receipt_lines": lambda: sample_row("receipt_lines", range(-25, 30)),
        "peers": lambda: sample_row("peers", ["ann", "new", "newer"]),
        "peer_links": lambda: sample_row(
            "peer_links", new_keys, link_types, names, names
        ),
        "time_tracking": lambda: rng.row(
            new_keys, names, ["2023-03-21"], ["9:00:01"], [1, 2]
        ),
        "p2p_calls": lambda: rng.row(
            names[:4], names[:3], titles, statuses, ["2023-03-21"], ["10:00:00"]
        ),
        "autotest_calls": lambda: rng.row(names, titles, statuses, ["0:00:07"]),
        "notes": lambda: ["stray", "words"],
    }
    tsv_feeds = ("cards", "store_prices", "card_transactions", "receipt_lines")
    lines = []
    for key in rng.ids(900):
        feed = rng.choice(
            [*row_factories, "p2p_calls", "p2p_calls", "card_transactions"]
        )
        fields = [_format_field(rng, value) for value in row_factories[feed]()]
        if rng.random() < 1 / 6:
            fields[rng.randrange(len(fields))] = rng.choice(INVALID_FIELD_VALUES)
        fields = rng.choice([fields] * 40 + [fields[1:], [*fields, ""], []])
        lines.append(
            (
                key,
                f"{feed}.txt",
                feed,
                ("\t" if feed in tsv_feeds else " ").join(fields),
            )
        )
    return lines


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    tables = _generate_retail_tables(rng) | _generate_school_tables(rng)
    return tables | {"import_lines": _generate_import_lines(rng, tables)}
