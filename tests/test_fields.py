"""Tests feed field parsers against Python references using synthetic corrupted values."""

import re
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tillmark.functions import fields


def match_groups(pattern, text):
    match = re.fullmatch(pattern, text, re.ASCII)
    if not match:
        raise ValueError(text)
    return match.groups()


def make_int_parser(bits):
    def parse(text):
        value = int(*match_groups(r"(-?\d+)", text))
        return value if -(2**bits) <= value < 2**bits else None

    return parse


def amount(text):
    exact = Decimal(*match_groups(r"(-?\d+(?:\.\d+)?)", text))
    value = exact.quantize(Decimal("0.000001"), ROUND_HALF_UP, Context(prec=200))
    return value if abs(value) < 10**12 else None


def day(text):
    return date(*map(int, match_groups(r"(\d{4})-(\d\d)-(\d\d)", text)))


def parse_time(text):
    return time(*map(int, match_groups(r"(\d\d?):(\d\d):(\d\d)", text)))


def seconds(text):
    time_of_day = parse_time(text)
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second


def moment(text):
    date_text, time_text = match_groups(r"(\S+) (\S+)", text)
    if "-" not in date_text:
        parts = date_text.split(".")
        date_text = "-".join(parts if len(parts[0]) == 4 else reversed(parts))
    return datetime.combine(day(date_text), parse_time(time_text))


FIELD_TYPE_CASES = {
    "INT": (make_int_parser(31), ["2147483647", "-2147483648", "1"]),
    "LONG": (make_int_parser(63), [str(2**63 - 1), str(-(2**63)), "0" * 30 + "7"]),
    "AMOUNT": (
        amount,
        ["999999999999.9999994", "-0.0000005", "1.0000004" + "9" * 45, "0" * 45],
    ),
    "DATE": (day, ["2024-02-29", "1900-02-28", "0001-12-31"]),
    "CLOCK": (seconds, ["23:59:59", "0:07:09"]),
    "TIMESTAMP": (
        moment,
        ["29.02.2024 0:07:09", "2022-03-13 02:30:00", "1582.10.10 23:59:59"],
    ),
}


def corrupt_text(rng, text):
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"0011223459", *"-+.,: eT\n\0٣"])
        text = text[:position] + inserted + text[position + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("kind", FIELD_TYPE_CASES)
def test_parsers_match_reference_on_corrupted_fields(spark, kind):
    rng, (parse, valid_texts), expected = Random(8), FIELD_TYPE_CASES[kind], {}
    for text in {corrupt_text(rng, rng.choice(valid_texts)) for _ in range(20_000)}:
        try:
            expected[text] = parse(text)
        except ValueError:
            expected[text] = None
    raw_df = spark.createDataFrame(pa.table({"text": list(expected)}))
    parsed_df = raw_df.select("text", getattr(fields, kind).from_feed(F.col("text")))
    assert dict(collect_sorted_rows(parsed_df)).items() - expected.items() == set()
