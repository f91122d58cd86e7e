"""The two sets of business rules that several reports can be computed under."""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Reading(StrEnum):
    """Business rule set: ``CODE`` as applied in practice, or ``SPEC`` as specified.

    Operators that support both document the differences in their docstrings.
    """

    CODE = "code"
    SPEC = "spec"


def explode_by_reading(
    code_columns: Mapping[str, Column], spec_columns: Mapping[str, Column]
) -> Column:
    """Explode each row into two, labelled by ``reading``, to compute both rule sets in one pass."""
    structs = [
        F.struct(
            F.lit(reading.value).alias("reading"),
            *(column.alias(name) for name, column in columns.items()),
        )
        for reading, columns in (
            (Reading.CODE, code_columns),
            (Reading.SPEC, spec_columns),
        )
    ]
    return F.inline(F.array(*structs))
