"""Audit filter overlap by counting the rows each filter removes under every possible ordering.

Filters are evaluated once. Each document gets a bitmask of the filters it fails, and rows are
counted per bitmask. Metrics for all orderings are derived from these few counts, without rescanning
the documents.

Most filters are row-level predicates. Duplicate detection instead uses a left semi self-join, which
checks whether an identical text with a smaller id exists without materializing the pairs.
"""

import string
from collections.abc import Mapping
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.documents import text_or_empty
from tillmark.operators.skew import lookup
from tillmark.scratch import materialize

# Eight filters have 40,320 orderings, which produce 322,560 report rows per part.
MAX_FILTERS = 8
# Duplicates of a text are salted into buckets of about this many rows to spread them across tasks.
_LANE_ROWS = 256

# Sentinel used in place of a predicate for the filter that rejects duplicates of an earlier text.
DUPLICATE_FILTER = "earlier copy"
Filters = Mapping[str, Column | str]


def _words(text: Column) -> Column:
    separators = string.whitespace.replace(" ", "")
    normalized = reduce(
        lambda acc, sep: F.replace(acc, F.lit(sep), F.lit(" ")), separators, text
    )
    return F.array_remove(F.split(normalized, " "), "")


def get_default_filters() -> Filters:
    """Return filters for short text, repetition, excess capitals, markup symbols and duplicates."""
    text = text_or_empty()
    word_count, distinct_word_count, uppercase_count, char_count = (
        count.cast("long")
        for count in (
            F.size(_words(text)),
            F.size(F.array_distinct(_words(text))),
            F.regexp_count(text, F.lit("[A-Z]")),
            F.length(text),
        )
    )
    return {
        "A": word_count < 50,
        "B": 100 * distinct_word_count < 65 * word_count,
        "C": 100 * uppercase_count > 5 * char_count,
        "D": text.rlike("[#$%&*|]"),
        "E": DUPLICATE_FILTER,
    }


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("hash")


def find_duplicate_rows(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``hash`` for each row whose exact text also occurs with a smaller id.

    ``hashes`` contains the ``hash`` of every row. Only texts with a repeated hash are compared,
    each against one representative per distinct text with that hash. Representatives are
    replicated to every salt bucket (``lane``) of their hash.
    """
    repeated = hashes.groupBy("hash").count().where("count > 1")
    salt_counts = materialize(
        repeated.select("hash", F.ceil(F.col("count") / _LANE_ROWS).alias("lanes"))
    )
    texts = docs.select("doc_id", _text_hash(), text_or_empty().alias("text"))
    candidates = materialize(
        lookup(texts.dropna(subset="doc_id"), salt_counts, ["hash"])
    )
    representatives = (
        candidates.groupBy("hash", "lanes", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    is_duplicate = F.expr("""own.hash = other.hash AND own.lane = other.lane
           AND own.text = other.text AND other.doc_id < own.doc_id""")
    return (
        candidates.withColumn("lane", F.pmod(F.xxhash64("doc_id"), "lanes"))
        .alias("own")
        .join(representatives.alias("other"), is_duplicate, "left_semi")
        .select("doc_id", "hash")
    )


class FilterAudit:
    """Evaluates ``filters``, each named by a single letter, on every row of ``docs``.

    A filter is either ``DUPLICATE_FILTER`` or a predicate that is true for failing rows; a null
    result passes. Duplicates are detected across the whole table, including rows removed by other
    filters. Counts are grouped by ``group_col``, with nulls treated as the empty string.

    Repeated rows are counted individually. Rows that share an id are not duplicates of each other,
    and rows with a null id are excluded from duplicate detection.
    """

    def __init__(
        self, docs: DataFrame, filters: Filters | None = None, group_col: str = "source"
    ):
        filters = get_default_filters() if filters is None else filters
        if not 0 < len(filters) <= MAX_FILTERS or any(
            len(name) != 1 for name in filters
        ):
            raise ValueError(
                f"expected 1 to {MAX_FILTERS} filters, each named by one letter"
            )
        self.bits = {name: 1 << i for i, name in enumerate(filters)}
        row_filters = {
            name: cond for name, cond in filters.items() if cond is not DUPLICATE_FILTER
        }
        bits = (
            F.zeroifnull(cond.cast("int")) * self.bits[name]
            for name, cond in row_filters.items()
        )
        failed_mask = sum(bits, F.lit(0)).alias("failed")
        self._rows = materialize(
            docs.select(
                "doc_id",
                _text_hash(),
                text_or_empty(group_col).alias("part"),
                failed_mask,
            )
        )
        self._failures = self._rows.withColumn("rows", F.lit(1))
        if duplicate_mask := sum(
            self.bits[name] for name in filters.keys() - row_filters.keys()
        ):
            duplicate_keys = find_duplicate_rows(docs, self._rows).distinct()
            duplicates = lookup(
                self._rows, duplicate_keys, ["doc_id", "hash"], "left_semi"
            )
            flagged = duplicates.withColumns(
                {"failed": F.lit(duplicate_mask), "rows": F.lit(0)}
            )
            self._failures = self._failures.unionByName(flagged)

    def verdicts(self) -> DataFrame:
        """Return each document's ``doc_id``, ``part``, ``failed`` bitmask and count of ``rows``.

        Rows with the same id, text and part form one document, which fails a filter if any of them
        does. ``bits`` maps each filter to its bit in the mask.
        """
        return (
            self._failures.groupBy("doc_id", "hash", "part")
            .agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
            .drop("hash")
        )

    def combinations(
        self, labels: DataFrame, label_conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Count total ``rows`` and rows per label condition, by ``part`` and ``failed`` bitmask.

        ``label_conditions`` maps output column names to predicates on ``labels``. An id matches a
        condition if any of its labels does.
        """
        flag_aggs = (
            F.bool_or(cond).alias(name) for name, cond in label_conditions.items()
        )
        label_flags = labels.groupBy("doc_id").agg(
            F.count("*").alias("labels"), *flag_aggs
        )
        label_counts = (
            F.sum(F.when(F.col(name), F.col("rows")).otherwise(0)).alias(name)
            for name in label_conditions
        )
        return (
            lookup(self.verdicts(), label_flags, ["doc_id"], "left")
            .groupBy("part", "failed")
            .agg(F.sum("rows").alias("rows"), *label_counts)
        )

    def _steps(self) -> DataFrame:
        """Return each step of each ordering, with its ``bit`` and a mask of ``earlier`` filters."""
        steps = [
            ("".join(order), i + 1, self.bits[name], sum(map(self.bits.get, order[:i])))
            for order in permutations(self.bits)
            for i, name in enumerate(order)
        ]
        column_names = ["filter_order", "step", "bit", "earlier"]
        return self._rows.sparkSession.createDataFrame(
            pa.table(list(zip(*steps, strict=True)), column_names),
            "filter_order string, step int, bit int, earlier int",
        )

    def report(
        self, labels: DataFrame, label_conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts.

        The metric columns are:

        - ``kept``: rows remaining after the step.
        - ``removed``: rows removed by the step.
        - ``redundant``: rows that fail this filter but were removed by an earlier one.
        - ``unique_fails``: rows that fail only this filter.
        - One column per entry in ``label_conditions``: removed rows with a matching label.
        - ``shapley``: rows removed by this filter, summed over all orderings. Divide by the number
          of orderings to get the filter's Shapley value.
        """

        def sum_if(condition: str, count_col: str = "rows") -> Column:
            return F.sum(F.when(F.expr(condition), F.col(count_col)).otherwise(0))

        # A step's result depends only on the set of preceding filters, not on their order.
        is_removed = "failed & (earlier | bit) = bit"
        step_metrics = (
            self.combinations(labels, label_conditions)
            .withColumn("bit", F.explode(F.lit(list(self.bits.values()))))
            .withColumn(
                "earlier",
                F.explode(F.sequence(F.lit(0), F.lit(sum(self.bits.values())))),
            )
            .where("earlier & bit = 0")
            .groupBy("part", "bit", "earlier")
            .agg(
                sum_if("failed & (earlier | bit) = 0").alias("kept"),
                sum_if(is_removed).alias("removed"),
                sum_if("failed & bit > 0 AND failed & earlier > 0").alias("redundant"),
                sum_if("failed = bit").alias("unique_fails"),
                *(sum_if(is_removed, name).alias(name) for name in label_conditions),
            )
        )
        shapley = (
            F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley")
        )
        metric_cols = "kept", "removed", "redundant", "unique_fails", *label_conditions
        return step_metrics.join(F.broadcast(self._steps()), ["bit", "earlier"]).select(
            "part", "filter_order", "step", *metric_cols, shapley
        )
