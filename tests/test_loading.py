"""Tests for feed parsing and loading. All malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tests.helpers import make_import_lines_df, collect_sorted_rows
from tillmark.functions import fields
from tillmark.plans.exports import export_delimited
from tillmark.sources.feeds import read_lines

SAMPLE_TIMESTAMP = datetime(2022, 3, 1, 0, 7, 9)
FIELD_VALUES = {
    "LONG": {"007": 7, "-0": 0, str(2**63 - 1): 2**63 - 1}
    | dict.fromkeys(["", "+1", " 1", "1\n", "1.0", "٣", str(2**63), "\\N"]),
    "AMOUNT": {
        "1.2345675": Decimal("1.234568"),
        "-0.0000005": Decimal("-0.000001"),
        "3": 3,
    }
    | dict.fromkeys(["1,5", "1.", ".5", "1e3", "999999999999.9999995", "9" * 500]),
    "DATE": {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(["2023-02-29", "2023-3-1", "2023-03-01 ", "0000-01-01"]),
    "CLOCK": {"0:07:09": 429, "23:59:59": 86_399}
    | dict.fromkeys(["24:00:00", "1:2:3", "07:08", "-1:00:00"]),
    "TIMESTAMP": dict.fromkeys(
        ["01.03.2022 0:07:09", "2022-03-01 00:07:09", "2022.03.01 0:07:09"],
        SAMPLE_TIMESTAMP,
    )
    | dict.fromkeys(["31.04.2022 1:00:00", "2022-03-01", "2022-03-01T00:07:09"]),
    "TEXT": {"": "", " a ": " a ", "\\n": "\\n"},
    "STATUS": {"Start": "Start", "start": None, "": None},
}

RETAIL_LINES = [
    ("receipt_lines", "10\t1\t1\t5\t5\t0", "accepted"),
    ("receipt_lines", "10\t1\t1\t5\t5\t0", "accepted"),
    ("receipt_lines", "11\t1\t1\t5\t5\t0", "orphan"),
    ("card_transactions", "10\t3\t5\t01.03.2022 0:07:09\t0", "orphan"),
    ("card_transactions", "10\t2\t5\t01.03.2022 0:07:09\t0", "accepted"),
    ("card_transactions", "10\t1\t6\t01.03.2022 0:07:09\t0", "duplicate_key"),
    ("card_transactions", "11\t3\t5\t01.03.2022 0:07:09\t0", "orphan"),
    ("card_transactions", "\\N\t3\t5\t01.03.2022 0:07:09\t0", "null_key"),
    ("cards", "1\t7\t\t\t\t", "duplicate_key"),
    ("cards", "2\t7\t\t\t\t", "accepted"),
    ("cards", "3\tseven\t\t\t\t", "malformed"),
]


@pytest.fixture
def shop(spark, warehouse_of):
    lines_df = make_import_lines_df(spark, *(line[:2] for line in RETAIL_LINES))
    return warehouse_of(cards=[(1, 7)], product_grid=[(1,)]), lines_df


@pytest.mark.parametrize("kind", FIELD_VALUES)
def test_fields_parse_to_typed_value_or_null(spark, kind):
    raw_df = spark.createDataFrame(
        [(text,) for text in FIELD_VALUES[kind]], "text string"
    )
    parsed_df = raw_df.select("text", getattr(fields, kind).from_feed(F.col("text")))
    assert dict(collect_sorted_rows(parsed_df)) == FIELD_VALUES[kind]


def test_lines_are_numbered_across_files_and_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, numbers in {
        "a": range(1, 4),
        "b": range(4, 900),
        "c": range(900, 905),
    }.items():
        (tmp_path / name).write_text("\r\n".join(map(str, numbers)))
    lines_df = read_lines(spark, {"notes": str(tmp_path)}).select(
        "line_id", "line_text", "line_no"
    )
    line_numbers = [*range(1, 4), *range(1, 897), *range(1, 6)]
    assert collect_sorted_rows(lines_df) == [
        (i, str(i), line_no) for i, line_no in enumerate(line_numbers, start=1)
    ]
