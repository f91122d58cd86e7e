"""Helpers for literals that are too large to pass to Spark element by element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[int | float], element_type: str) -> Column:
    """Build an array literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
