"""Test that in-place FIM matches a slicing reference and is reversible. All texts are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, strategies

from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    HUGE_TEXT,
    documents,
    sort_nulls_last,
    make_edge_case_rows,
    values,
)
from tillmark.llm.fill_in_middle import (
    FimSettings,
    fill_in_middle,
    restore,
    rotate_in_place,
)

RESULT_COLUMNS = "n", "form", "prefix_chars", "middle_chars", "output"


def reference_transform(doc_id, text):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if draws[3] % 100 < 20:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def build_expected_rows(rows):
    return sort_nulls_last(
        (doc_id, *reference_transform(doc_id, text or ""), text or "")
        for doc_id, text in rows
    )


@given(strategies.binary(), strategies.binary(), strategies.binary(min_size=1))
def test_rotation_swaps_two_blocks(prefix, first, second):
    buffer = bytearray(prefix + first + second)
    rotate_in_place(buffer, len(prefix), len(prefix + first))
    assert buffer == prefix + second + first


def test_handles_partial_sentinels_and_multibyte_characters(spark):
    rng = Random(5)
    fragments = [*"<<>>PSM az@[`{\n\0éЖ日\U0001f600", "<S", "M>", "word"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    ids = range(-1500, 1500)
    rows = values(fill_in_middle(documents(spark, texts, ids), restored=True), "*")
    assert rows == build_expected_rows(zip(ids, texts, strict=True))
    assert {row[2] for row in rows} == {"plain", "psm", "spm"}


def test_edge_case_rows_preserve_columns_without_shuffle(spark, unruly):
    docs = unruly.unionByName(
        documents(spark, [HUGE_TEXT], [70]), allowMissingColumns=True
    )
    docs = docs.selectExpr("*", "1 AS form", "2 AS restored")
    restored_df = restore(fill_in_middle(docs, carry=docs.columns))
    assert sorted(restored_df.columns) == sorted({*docs.columns, *RESULT_COLUMNS})
    assert "Exchange" not in get_physical_plan(restored_df)
    expected = build_expected_rows([*make_edge_case_rows(), (70, HUGE_TEXT)])
    assert values(restored_df, "doc_id", *RESULT_COLUMNS, "restored") == expected


def test_empty_input_returns_no_rows(no_documents):
    assert restore(fill_in_middle(no_documents)).isEmpty()


def test_custom_sentinels_and_rates(spark):
    settings = FimSettings(7, 100, 100, ("«pre»".encode(), b"[middle]", b"\x01"))
    result_df = fill_in_middle(
        documents(spark, ["one <P> two"] * 50), settings, restored=True
    )
    assert set(values(result_df, "form", "restored")) == {("spm", "one <P> two")}
    assert len(set(values(result_df, "output"))) > 10


def test_malformed_outputs_restore_to_null(spark):
    # All rows except the first are intentionally malformed.
    outputs = [
        "<P>a<S>c<M>b",
        "<P>a<S>c<M>b",
        "<P>a<S>c",
        "x<P><S><M>",
        "<P><S><M><M>",
        None,
        "a",
    ]
    forms = ["psm", "spm", "psm", "psm", "psm", "psm", None]
    restored_df = restore(documents(spark, outputs, output=outputs, form=forms))
    assert [text for _, text in values(restored_df, "doc_id", "restored")] == [
        "abc",
        *[None] * 6,
    ]


@pytest.mark.parametrize(
    "marks", [(b"a", b"a", b"b"), (b"|p|", b"m", b"s"), (b"ab", b"bc", b"d")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        FimSettings(sentinels=marks)
