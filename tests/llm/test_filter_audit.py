"""Test that the audit matches running every filter permutation. All texts are synthetic."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_scalable_plan
from tests.llm.corpora import (
    HUGE_TEXT,
    documents,
    sort_nulls_last,
    generate_words,
    values,
    tokenize_words,
)
from tillmark.llm import filter_audit
from tillmark.llm.filter_audit import DUPLICATE_FILTER, FilterAudit


def get_failed_filters(doc_id, text, rows):
    words = tokenize_words(text)
    matching_ids = (
        other_id for other_id, other_text, _ in rows if (other_text or "") == text
    )
    failure_flags = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None
        and any(
            other_id is not None and other_id < doc_id for other_id in matching_ids
        ),
    }
    return {name for name, failed in failure_flags.items() if failed}


def run_filter_permutations(rows, good):
    filter_results = [
        (doc_id, source or "", get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, source in rows
    ]
    report, totals = [], Counter()
    for group in {group for _, group, _ in filter_results}:
        docs = [
            (doc_id, failed)
            for doc_id, doc_group, failed in filter_results
            if doc_group == group
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failed for _, failed in docs) - len(removed_ids)
                exclusive = sum(failed == {name} for _, failed in docs)
                counts = (
                    len(remaining),
                    len(removed_ids),
                    redundant,
                    exclusive,
                    sum(doc_id in good for doc_id in removed_ids),
                )
                report.append((group, "".join(order), step, *counts))
                totals[group, name] += len(removed_ids)
    return sort_nulls_last((*row, totals[row[0], row[1][row[2] - 1]]) for row in report)


def assert_audit_matches_reference(docs, good):
    # Give each good id two conflicting labels: one good and one bad.
    labels = documents(
        docs.sparkSession, ["1"] * len(good) + ["0"] * len(good), [*good, *good]
    )
    report = FilterAudit(docs).report(labels, {"good_lost": F.col("text") == "1"})
    assert_scalable_plan(report)
    assert values(report, "*") == run_filter_permutations(
        values(docs, "doc_id", "text", "source"), good
    )


@pytest.fixture
def mixed(spark):
    rng = Random(3)
    suffixes = ["", "", "|", "Z" * 19, "É" * 40]

    def generate_text():
        words = generate_words(
            rng, rng.choice([49, 50, 70]), rng.choice([30, 60, 5000])
        )
        return rng.choice(" \t\n\v\f\r").join(words) + rng.choice(suffixes)

    boundary_texts = [
        " ".join(map(str, [*range(65), *[0] * count])) for count in (35, 36)
    ]
    boundary_texts += ["A" + "é" * count for count in (18, 19)]
    texts = [
        *boundary_texts,
        *rng.choices([generate_text() for _ in range(150)], k=250),
    ]
    return documents(
        spark, texts, source=rng.choices(["web", "Web", "", None], k=len(texts))
    )


def test_report_matches_reference(mixed, spread_out):
    assert_audit_matches_reference(mixed, good=range(0, 300, 3))


def test_hash_collisions_are_not_treated_as_duplicates(mixed, monkeypatch):
    monkeypatch.setattr(
        filter_audit, "_text_hash", lambda: (F.length("text") % 2).alias("hash")
    )
    monkeypatch.setattr(filter_audit, "_LANE_ROWS", 7)
    assert_audit_matches_reference(mixed, good=[])


def test_edge_case_rows_match_reference(spark, unruly):
    huge_df = documents(spark, [HUGE_TEXT] * 2, [70, 71], source=["a", "c"])
    assert_audit_matches_reference(
        unruly.unionByName(huge_df, allowMissingColumns=True), [1, 50]
    )


def test_empty_input_yields_empty_report(no_documents):
    assert_audit_matches_reference(no_documents, good=[1])


def test_large_duplicate_group_keeps_smallest_id(spark, spread_out):
    docs = spark.range(0, 30_000, 1, 6).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 1, 'the same', string(id)) AS text",
        "'web' AS source",
    )
    duplicates_df = (
        FilterAudit(docs, {"E": DUPLICATE_FILTER}).verdicts().where("failed = 1")
    )
    assert values(duplicates_df, "doc_id") == [
        (doc_id,) for doc_id in range(4, 30_000, 3)
    ]


def test_supports_custom_predicates_and_treats_null_as_passing(spark):
    docs = documents(spark, ["a", "bb", "ccc"], lang=["en", "de", None], site=["x"] * 3)
    audit = FilterAudit(
        docs, {"L": F.col("lang") != "en", "S": F.length("text") < 3}, "site"
    )
    assert values(
        audit.report(docs, {}), "filter_order", "step", "kept", "removed", "shapley"
    ) == [
        ("LS", 1, 2, 1, 1),
        ("LS", 2, 1, 1, 3),
        ("SL", 1, 1, 2, 3),
        ("SL", 2, 1, 0, 1),
    ]
    with pytest.raises(ValueError, match="one letter"):
        FilterAudit(docs, {"short": F.length("text") < 3})
