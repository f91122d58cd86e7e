"""Tests of the built-in queries on sample tables against SQL, the tokenizers library and held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_results_equal
from tests.llm.corpora import values
from tests.llm.test_fill_in_middle import reference_transform
from tillmark.llm import queries
from tillmark.llm.word_encoder import read_tokenizer


def table(data_dir, name):
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0])


def encode_with_reference_tokenizer(data_dir, name):
    texts = table(data_dir, "documents").text.fillna("").tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def join_labels(result_df, data_dir):
    return result_df.toArrow().to_pandas().merge(table(data_dir, "labels"))


def assert_query_matches_sql(spark, data_dir, query, *table_names):
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(queries.statement(query.__name__)).to_arrow_table()
    assert_results_equal(query(spark, str(data_dir)), expected)


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.near_duplicate_components]
)
def test_duplicate_queries_match_reference_sql(spark, sample_dir, query):
    assert_query_matches_sql(spark, sample_dir, query, "documents")


def test_filter_interactions_match_reference_sql(spark, sample_dir):
    query = queries.filter_interactions
    assert_query_matches_sql(spark, sample_dir, query, "documents", "labels")


def test_archived_pages_match_reference_sql(spark, sample_dir, tmp_path):
    pages = table(sample_dir, "pages")
    duplicates = [
        pages[::step].assign(page_id=pages.page_id * step - 10_000 * step)
        for step in (2, 3)
    ]
    pd.concat([pages, *duplicates]).to_parquet(tmp_path / "pages.parquet", index=False)
    assert_query_matches_sql(spark, tmp_path, queries.archived_pages, "pages")


def test_token_file_index_matches_reference_tokenizer(spark, sample_dir):
    ids = [
        [*row, queries.END_ID]
        for row in encode_with_reference_tokenizer(sample_dir, queries.WORD_TOKENIZER)
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert [
        row[1:] for row in values(queries.token_file_index(spark, sample_dir), "*")
    ] == [
        (start, len(row), zlib.crc32(pack_ids(row)))
        for start, row in zip(starts, ids, strict=False)
    ]


def test_bpe_digests_match_reference_ids_and_original_texts(spark, sample_dir):
    ids = encode_with_reference_tokenizer(sample_dir, queries.BYTE_TOKENIZER)
    texts = table(sample_dir, "documents").text
    assert [
        row[1:] for row in values(queries.bpe_round_trip(spark, sample_dir), "*")
    ] == [
        (len(row), sha256(pack_ids(row)).hexdigest(), sha256(text.encode()).hexdigest())
        for row, text in zip(ids, texts.fillna(""), strict=True)
    ]


def test_infilling_digests_match_reference_transform_and_original_texts(
    spark, sample_dir
):
    docs = table(sample_dir, "documents").fillna({"text": ""})
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text, strict=True):
        *metadata, output = reference_transform(doc_id, text)
        digests = (sha256(content.encode()).hexdigest() for content in (output, text))
        expected.append((doc_id, *metadata, *digests))
    assert values(queries.infilling_round_trip(spark, sample_dir), "*") == expected


def test_packed_pieces_match_reference_tokenizer_with_little_padding(spark, sample_dir):
    encoded = encode_with_reference_tokenizer(sample_dir, queries.BYTE_TOKENIZER)
    doc_ids = table(sample_dir, "documents").doc_id
    token_ids = {
        doc_id: [*row, queries.PACKED_END_ID]
        for doc_id, row in zip(doc_ids, encoded, strict=True)
    }
    next_start = dict.fromkeys(token_ids, 0)
    pieces = values(queries.packed_pieces(spark, sample_dir), "*")
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert (start, doc_tokens) == (
            next_start[doc_id],
            len(token_ids[doc_id]),
        ) and offset + length <= 2048
        assert checksum == zlib.crc32(
            pack_ids(token_ids[doc_id][start : start + length])
        )
        next_start[doc_id] += length
    assert next_start == {doc_id: len(row) for doc_id, row in token_ids.items()}
    assert sum(next_start.values()) > 0.97 * 2048 * len({piece[5] for piece in pieces})


def test_source_mix_meets_targets(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).toArrow().to_pandas()
    sources = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert (usage.taken <= 2 * usage["size"]).all()


def test_toxicity_predictions_on_held_out_labels(spark, sample_dir):
    labeled_pdf = join_labels(queries.toxicity_scores(spark, sample_dir), sample_dir)
    assert labeled_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labeled_pdf.doc_id
    ]
    positive_rates = labeled_pdf[labeled_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


@pytest.mark.parametrize("query", [queries.quality_sample, queries.quality_verdicts])
def test_high_quality_documents_have_higher_retention_rate(spark, sample_dir, query):
    retention_rates = (
        join_labels(query(spark, sample_dir), sample_dir).groupby("quality").kept.mean()
    )
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.5


def test_reversing_word_order_lowers_pseudo_likelihood(spark, sample_dir, tmp_path):
    docs = table(sample_dir, "documents")
    sampled_docs = docs[docs.n_chars > 2000][::10]
    reversed_texts = sampled_docs.text.map(
        lambda text: " ".join(reversed(text.split()))
    )
    combined_docs = pd.concat(
        [
            docs,
            sampled_docs.assign(doc_id=-1 - sampled_docs.doc_id, text=reversed_texts),
        ]
    )
    combined_docs.to_parquet(tmp_path / "documents.parquet", index=False)
    scored_df = queries.pseudo_likelihoods(spark, str(tmp_path))
    scores = dict(values(scored_df, "doc_id", "pseudo_log_likelihood"))
    assert len(scores) == len(combined_docs)
    assert (
        np.mean(
            [scores[doc_id] > scores[-1 - doc_id] for doc_id in sampled_docs.doc_id]
        )
        > 0.85
    )
