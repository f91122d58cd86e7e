"""Predefined queries that each apply one operator to a whole table with default parameters.

``data_dir`` is read-only and contains the ``documents``, ``labels`` and ``pages`` Parquet tables.
Indexes and output files are written to new directories under the checkpoint directory. Queries
expressible in plain SQL have a reference ``.sql`` file in ``statements`` that tests compare against.
"""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm import toxicity
from tillmark.llm.bpe import BpeCodec
from tillmark.llm.captures import (
    PAGE_ID_FIELD,
    archive_pages,
    assemble_captures,
    resolve_revisits,
)
from tillmark.llm.documents import sample_labelled_texts, read_table
from tillmark.llm.exact_dedup import DigestIndex
from tillmark.llm.fill_in_middle import fill_in_middle
from tillmark.llm.filter_audit import FilterAudit
from tillmark.llm.harmonic_packing import HarmonicPacker
from tillmark.llm.importance import importance_sample
from tillmark.llm.jaccard_join import JaccardJoin
from tillmark.llm.mixing import SourceMix, assign_weights_round_robin
from tillmark.llm.ngram_ratio import NgramRatio
from tillmark.llm.pseudo_likelihood import MaskedWordModel
from tillmark.llm.quality_rules import apply_quality_rules
from tillmark.llm.token_files import read_token_files, write_token_files
from tillmark.llm.warc_files import extract_header_values, read_records
from tillmark.llm.word_encoder import read_tokenizer
from tillmark.scratch import materialize, create_scratch_dir

SOURCE_WEIGHTS = (3, 1, 2)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for token files and packed sequences, respectively.
END_ID, PACKED_END_ID = 2, 1
# Maximum number of documents labelled high quality used to fit the trusted-text model.
MAX_TRUSTED_ROWS = 200_000
# Placeholder, because the pages table has no fetch timestamp.
CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def statement(name: str) -> str:
    """Return the DuckDB SQL for the named query. It expects views named after the tables."""
    return (Path(__file__).parent / "statements" / f"{name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are not trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout split."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def _train_quality_model(docs: DataFrame, labels: DataFrame) -> NgramRatio:
    trusted = sample_labelled_texts(
        docs, labels.where("quality = 1"), "quality", MAX_TRUSTED_ROWS
    )
    return NgramRatio.fit(trusted, docs)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    index = DigestIndex(spark, create_scratch_dir(spark, "digest-index"))
    return index.admit(_read_texts(spark, data_dir)).drop("key")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked-word model trained on the corpus."""
    docs = _read_texts(spark, data_dir)
    return MaskedWordModel.fit(docs).score(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a source mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return SourceMix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS)).usage()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(_read_texts(spark, data_dir)).components().drop("key")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's token offset, count and checksum."""
    path = create_scratch_dir(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir), path, read_tokenizer(WORD_TOKENIZER), END_ID
    )
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use importance sampling to select documents that resemble those labelled high quality.

    The sampling fraction equals the fraction of labelled documents that are high quality.
    """
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return importance_sample(
        docs, _train_quality_model(docs, labels), round(fraction * docs.count())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return apply_quality_rules(docs, _train_quality_model(docs, labels))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarise each page's capture."""
    path = create_scratch_dir(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), path, CAPTURE_TIME)

    raw_page_id = F.get(
        extract_header_values(F.col("payload").cast("string"), PAGE_ID_FIELD), 0
    )
    summaries = read_records(spark, path).withColumns(
        {
            "page_id": F.when(F.col("record_type") == "metadata", raw_page_id).cast(
                "long"
            ),
            "payload": F.struct(
                F.length("payload").cast("long").alias("bytes"),
                F.sha1("payload").alias("digest"),
            ),
        }
    )
    captures = materialize(
        assemble_captures(summaries.drop("header", "http_header", "date"))
    )
    page_id = F.get("metadata.page_id", 0)
    response_payload = F.col("response.payload")
    payload = F.coalesce("original.payload", response_payload)
    return resolve_revisits(captures, page_id=page_id, payload=response_payload).select(
        page_id.alias("page_id"),
        payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and decoded text."""
    docs = _read_texts(spark, data_dir)
    codec = BpeCodec.for_corpus(docs, read_tokenizer(BYTE_TOKENIZER))
    return codec.encode(docs, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals by filter, source and step for all 120 orderings of the five filters."""
    loss_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    audit = FilterAudit(read_table(spark, data_dir, "documents"))
    return audit.report(read_table(spark, data_dir, "labels"), loss_conditions)


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and digests of its output and restored text."""
    text_cols = "output", "restored"
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in text_cols}
    return (
        fill_in_middle(_read_texts(spark, data_dir), restored=True)
        .withColumns(digests)
        .drop(*text_cols)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = _read_texts(spark, data_dir)
    codec = BpeCodec.for_corpus(docs, read_tokenizer(BYTE_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return (
        HarmonicPacker(codec.ids_of, PACKED_END_ID)
        .pieces(docs)
        .select(
            "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
        )
    )


QUERIES = {
    query.__name__: query
    for query in (
        exact_duplicates,
        near_duplicate_components,
        toxicity_scores,
        quality_sample,
        quality_verdicts,
        pseudo_likelihoods,
        source_mix,
        bpe_round_trip,
        token_file_index,
        archived_pages,
        filter_interactions,
        infilling_round_trip,
        packed_pieces,
    )
}
