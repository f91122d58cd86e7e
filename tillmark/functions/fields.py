"""Field types for table columns, with their string parsing and formatting rules."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.exact import integer_divide

NULL_MARKER = "\\N"

# Status values reported by each stage of a check.
START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"
STATUSES = (START, SUCCESS, FAILURE)

_YEAR = "(?!0000)[0-9]{4}"
_TIME_OF_DAY = "([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_YEAR_FIRST_DATE = _YEAR + r"\.[0-9]{2}\.[0-9]{2}"
_DAY_FIRST_DATE = r"[0-9]{2}\.[0-9]{2}\." + _YEAR


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def _normalize_timestamp(text: Column) -> Column:
    year_first = F.regexp_replace(
        text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3.$2.$1"
    )
    return F.regexp_replace(year_first, r"\A([0-9]{4})\.([0-9]{2})\.", "$1-$2-")


def _parse_time_seconds(text: Column) -> Column:
    hours, minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(part)).try_cast("long")
        for part in (1, 2, 3)
    )
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return (F.abs(hours) * 3600 + minutes * 60 + seconds) * sign


def _format_time_seconds(seconds: Column) -> Column:
    """Format seconds as ``HH:mm:ss``, allowing negative times and hours above 23."""
    abs_seconds = F.abs(seconds.cast("long"))
    parts = (
        integer_divide(abs_seconds, 3600),
        integer_divide(abs_seconds, 60) % 60,
        abs_seconds % 60,
    )
    padded = (F.concat(F.when(part < 10, "0").otherwise(""), part) for part in parts)
    sign = F.when(seconds < 0, "-").when(seconds >= 0, "")
    return F.concat(sign, F.concat_ws(":", *padded))


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class FieldType:
    """A Spark SQL type and its string representation.

    ``marks`` lists the non-digit characters the string can contain, or is None to allow any. Feed
    values must match ``pattern``, and ``normalise`` converts them to the canonical format.
    ``encode`` and ``decode`` apply any extra conversion needed when a cast alone is not enough.
    ``exported`` matches values that are valid in tables and exports but not in feeds.
    """

    sql_type: str
    marks: str | None = None
    pattern: str | None = None
    normalise: Callable[[Column], Column] = _identity
    encode: Callable[[Column], Column] = _identity
    decode: Callable[[Column], Column] = _identity
    exported: str | None = None

    def can_hold(self, character: str) -> bool:
        return self.marks is None or character in self.marks

    def to_text(self, value: Column) -> Column:
        return self.encode(value).cast("string")

    def from_text(self, text: Column) -> Column:
        """Parse the output of ``to_text``. Any value a table can store round-trips."""
        return self.decode(text).try_cast(self.sql_type)

    def from_feed(self, text: Column, is_export: bool = False) -> Column:
        """Parse untrusted text, returning null if it is malformed or cannot be cast to the type."""
        if self.pattern is None:
            return text
        pattern = (
            f"{self.pattern}|{self.exported}"
            if is_export and self.exported
            else self.pattern
        )
        return F.when(
            is_full_match(text, pattern), self.from_text(self.normalise(text))
        )


TEXT = FieldType("string")
STATUS = FieldType("string", pattern="|".join(STATUSES))
INT = FieldType("int", marks="-", pattern="-?[0-9]+")
LONG = FieldType("bigint", marks="-", pattern="-?[0-9]+")
AMOUNT = FieldType("decimal(18,6)", marks="-.", pattern=r"-?[0-9]+(\.[0-9]+)?")
DATE = FieldType("date", marks="+-", pattern=_ISO_DATE)
CLOCK = FieldType(
    "int",
    marks="-:",
    pattern=_TIME_OF_DAY,
    encode=_format_time_seconds,
    decode=_parse_time_seconds,
    exported="-?[0-9]{2,6}:[0-5][0-9]:[0-5][0-9]",
)
TIMESTAMP = FieldType(
    "timestamp_ntz",
    marks="+- :.",
    pattern=f"({_DAY_FIRST_DATE}|{_ISO_DATE}|{_YEAR_FIRST_DATE}) {_TIME_OF_DAY}",
    normalise=_normalize_timestamp,
    exported=rf"{_ISO_DATE} {_TIME_OF_DAY}\.[0-9]{{1,6}}",
)
