"""Test that the digest index deduplicates texts across batches and restarts."""

from hashlib import sha256

import pytest

from tests.helpers import get_physical_plan
from tests.llm.corpora import documents, sort_nulls_last, make_edge_case_rows, values
from tillmark.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tillmark.scratch import materialize

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, tmp_path / "it's an index", buckets=3)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, index):
    texts = ["é b", "é\t\vb", "\fé\rb", None, "", " ", "É b", "é b"]
    result_df = index.admit(documents(spark, texts))
    assert values(result_df, *RESULT_COLUMNS) == [
        *((doc_id, 1, 3, doc_id == 1) for doc_id in (0, 1, 2)),
        *((doc_id, 5, 3, doc_id == 5) for doc_id in (3, 4, 5)),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]
    assert (
        values(result_df, "doc_id", "text_sha256")[0][1]
        == sha256("éb".encode()).hexdigest()
    )


def test_incremental_batch_adds_only_new_texts_and_is_idempotent(
    spark, index, tmp_path
):
    index.admit(documents(spark, ["old", "older"]))
    reopened = DigestIndex(spark, tmp_path / "it's an index", buckets=99)
    batch_df = documents(spark, ["o l d", "new", "ne w"], ids=[7, 8, 9])
    for _ in range(2):
        actual = values(reopened.admit(batch_df), *RESULT_COLUMNS)
        assert actual == [(7, 0, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    with reopened.as_table() as table_name:
        assert reopened.buckets == 3 and spark.table(table_name).count() == 3


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index, spread_out):
    digests = index.admit(documents(spark, ["a", "b"])).select("text_sha256").toArrow()
    with index.as_table() as table_name:
        plan = get_physical_plan(
            index.unseen(spark.createDataFrame(digests), table_name)
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_preserves_columns_and_removes_duplicate_rows(unruly, index):
    deduped_df = drop_exact_duplicates(unruly, index)
    dropped = {(0, None), (1, ""), (5, "two words"), (None, "one"), (None, None)}
    assert deduped_df.columns == unruly.columns
    assert values(deduped_df, "doc_id", "text") == sort_nulls_last(
        set(make_edge_case_rows()) - dropped
    )


def test_empty_batch_returns_no_rows(no_documents, index):
    assert index.admit(no_documents).isEmpty()


@pytest.mark.parametrize(
    "ids", [[1, 2, 3], [1, 1, 3]], ids=["distinct rows", "a repeated row"]
)
def test_dropping_duplicates_shuffles_texts_once(spark, index, spread_out, ids):
    deduped_df = drop_exact_duplicates(
        materialize(documents(spark, ["a", "a", "b"], ids)), index
    )
    plan_above_scan = get_physical_plan(deduped_df).partition(
        "FileScan parquet [doc_id"
    )[0]
    assert plan_above_scan.count("Exchange") == 1
    assert values(deduped_df, "doc_id", "text") == [(1, "a"), (3, "b")]
