"""Headerless UTF-8 delimited files: plain feeds, plus lossless escaped text and quoted CSV."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.fields import NULL_MARKER, FieldType
from tillmark.schemas import TableSchema

# Backslash escapes for the text format. Readers strip a byte order mark (BOM) at the start of a
# file, so it is written as octal byte escapes.
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t", "\ufeff": r"\357\273\277"}

# Placeholders that protect escaped backslashes and delimiters while a line is split.
_HELD_BACKSLASH, _HELD_DELIMITER = r"\B", r"\D"


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class PlainText:
    """Delimited text with ``\\N`` for null and no escaping."""

    delimiter: str

    def split(self, line: Column) -> Column:
        return F.split(line, re.escape(self.delimiter))

    def cell_text(self, cell: Column, field_type: FieldType) -> Column:
        """Decode a cell returned by ``split`` into its text value."""
        return F.nullif(cell, F.lit(NULL_MARKER))


@dataclass(frozen=True)
class EscapedText(PlainText):
    """Delimited text with one row per line, ``\\N`` for null and backslash escaping.

    Values never span lines, so files are splittable and can be read in parallel.
    """

    def __post_init__(self):
        delimiter = self.delimiter
        if len(delimiter) != 1 or delimiter.isalnum() or delimiter in "\\\r\n\ufeff":
            raise ValueError(
                f"cannot delimit with {delimiter!r}: it must be one character, "
                "and not a letter, a digit, a backslash or a line break"
            )

    def split(self, line: Column) -> Column:
        placeholders = {r"\\": _HELD_BACKSLASH, "\\" + self.delimiter: _HELD_DELIMITER}
        return super().split(_apply_replacements(line, placeholders))

    def cell_text(self, cell: Column, field_type: FieldType) -> Column:
        text = super().cell_text(cell, field_type)
        unescapes = {escape: character for character, escape in _ESCAPES.items()}
        unescapes |= {_HELD_DELIMITER: self.delimiter, _HELD_BACKSLASH: "\\"}
        return (
            _apply_replacements(text, unescapes)
            if field_type.can_hold(self.delimiter)
            else text
        )

    def write(self, df: DataFrame, layout: TableSchema, path: str) -> None:
        escapes = {"\\": r"\\", self.delimiter: "\\" + self.delimiter, **_ESCAPES}
        cells = []
        for name, field_type in layout.fields.items():
            text = field_type.to_text(F.col(name))
            if field_type.can_hold(self.delimiter):
                text = _apply_replacements(text, escapes)
            cells.append(F.coalesce(text, F.lit(NULL_MARKER)))
        df.select(F.concat_ws(self.delimiter, *cells)).write.text(path)

    def read(self, spark: SparkSession, layout: TableSchema, path: str) -> DataFrame:
        typed_cols = (
            field_type.from_text(
                self.cell_text(F.get("cells", index), field_type)
            ).alias(name)
            for index, (name, field_type) in enumerate(layout.fields.items())
        )
        return (
            spark.read.text(path)
            .withColumn("cells", self.split(F.col("value")))
            .select(*typed_cols)
        )


@dataclass(frozen=True)
class Dialect:
    """Per-load overrides of the default feed format: a custom delimiter and backslash escaping."""

    delimiter: str | None = None
    escaped: bool = False

    def of(self, layout: TableSchema) -> PlainText:
        return (EscapedText if self.escaped else PlainText)(
            self.delimiter or layout.delimiter
        )


DEFAULT_DIALECT = Dialect()


@dataclass(frozen=True)
class QuotedCsv:
    """RFC 4180 CSV, quoted as needed. Null is an empty field and the empty string is ``""``.

    Quoted values may span lines, so each part file is read by a single task.
    """

    def write(self, df: DataFrame, layout: TableSchema, path: str) -> None:
        cells = []
        for name, field_type in layout.fields.items():
            text = field_type.to_text(F.col(name))
            if field_type.can_hold(","):
                quoted = F.concat(
                    F.lit('"'), _apply_replacements(text, {'"': '""'}), F.lit('"')
                )
                needs_quotes = text.rlike(r'\A\z|\A | \z|[",\x00-\x1f\ufeff]')
                text = F.when(needs_quotes, quoted).otherwise(text)
            cells.append(F.coalesce(text, F.lit("")))
        df.select(F.concat_ws(",", *cells)).write.text(path)

    def read(self, spark: SparkSession, layout: TableSchema, path: str) -> DataFrame:
        raw_df = spark.read.csv(
            path,
            schema=", ".join(f"{name} string" for name in layout.fields),
            escape='"',
            # If unset, the parser defaults this to NUL and drops that character from the data.
            charToEscapeQuoteEscaping='"',
            multiLine=True,
            lineSep="\n",
            mode="FAILFAST",
            # Spark applies nullValue to quoted text too, so use a sentinel that is not in the data.
            nullValue=uuid4().hex,
        )
        return raw_df.select(
            *(
                field_type.from_text(F.col(name)).alias(name)
                for name, field_type in layout.fields.items()
            )
        )


FileFormat = EscapedText | QuotedCsv

FORMATS: dict[str, FileFormat] = {"csv": QuotedCsv(), "tsv": EscapedText("\t")}


def get_file_format(name: str) -> FileFormat:
    if name not in FORMATS:
        raise ValueError(f"unknown format {name!r}; expected {' or '.join(FORMATS)}")
    return FORMATS[name]
