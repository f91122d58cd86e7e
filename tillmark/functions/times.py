"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime | date) -> Column:
    """Build a timestamp literal that supports Parquet filter pushdown. Dates map to midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``.

    Uses plain subtraction because ``timestampdiff`` converts through the session time zone and
    shifts times that fall in a daylight-saving gap.
    """
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def to_epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to epoch microseconds, for differences and ordering."""
    return micros_between(timestamp(_EPOCH), moment)


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_secs(day: Column, secs: Column) -> Column:
    """Convert a date and an offset of ``secs`` from midnight to epoch seconds."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY + secs


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, timestamp(_EPOCH))


def from_epoch_secs(secs: Column) -> Column:
    return timestamp(_EPOCH) + F.make_dt_interval(secs=secs)
