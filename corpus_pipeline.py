"""Pipeline from raw documents to token ids: toxicity filter, exact and near dedup, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. All stages but the
last preserve the input columns, including extra ones, and return no rows for empty input.
Null text is treated as empty. Duplicate rows pass the first stage and are then deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.bpe import BpeCodec
from tillmark.llm.documents import read_table, text_or_empty
from tillmark.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tillmark.llm.jaccard_join import drop_near_duplicates
from tillmark.llm.mixing import SourceMix, assign_weights_round_robin
from tillmark.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS, train_toxicity_model
from tillmark.llm.word_encoder import read_tokenizer
from tillmark.scratch import materialize, create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, create_scratch_dir(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.75)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; documents may be dropped, truncated or repeated."""
    return SourceMix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and a round-trip check."""
    codec = BpeCodec.for_corpus(docs, read_tokenizer(BYTE_TOKENIZER))
    checksum = F.xxhash64(text_or_empty())
    input_df = docs.select("doc_id", "text", checksum.alias("expected"))
    decoded_df = codec.encode(input_df, carry=["doc_id", "expected"], decoded=True)
    return decoded_df.select(
        "doc_id", "n_tokens", "ids", (checksum == F.col("expected")).alias("round_trip")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
