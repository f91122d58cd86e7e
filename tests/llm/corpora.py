"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

import re
import struct
from random import Random

import pyarrow as pa
import xxhash
from hypothesis import strategies
from pyspark.sql import functions as F

LONG_TEXT = " ".join(f"w{number % 9973}x{number % 7}" for number in range(60_000))
# Longer than any chunk, lane or batch that a task processes.
HUGE_TEXT = "\n".join([LONG_TEXT] * 10)
EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\v\f", "one", "ONE", "two words", "two\n\nwords ", "nul\0byte"),
    *("no break", "Ёж и ёж", "é é İ ΟΔΟΣ", "\U0001f600\U0001f600 日本語", "x" * 5000),
    *(
        "it's <|endoftext|> they'll<|startoftext|>",
        "a b c a b c\na b c\n\na b c\n",
        LONG_TEXT,
    ),
]
# Names that collide with operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "key row score size lane kept ids start place noise tokens a.b c`d".split()
)

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*"'''   \n\t\r\v\x1c\x85  sStrevmld1².,!#|éЖ日́\U0001f600", "the", "ll"]
        + ["<|endoftext|>", "<|endof"]
    )
    | strategies.characters(exclude_categories=["Cs"]),
    max_size=30,
).map("".join)


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def spark_xxhash64(type_codes, *values):
    """Compute Spark's ``xxhash64`` of ints (``i``), longs (``q``) and strings (``s``)."""
    state = 42
    for type_code, value in zip(type_codes, values, strict=True):
        packed = (
            value.encode() if type_code == "s" else struct.pack(f"<{type_code}", value)
        )
        state = xxhash.xxh64_intdigest(packed, state)
    return state - (state >> 63 << 64)


def documents(spark, texts, ids=None, **columns):
    """Build a DataFrame of ``texts`` in three partitions; ``ids`` defaults to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).coalesce(3)


def make_edge_case_rows():
    """Ids and texts: the odd ones, a repeated row, a repeated id and rows without an id."""
    extra_rows = [
        (50, "said twice over"),
        (50, "said twice over"),
        (50, "another"),
        (None, "nameless"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows, (None, "one"), (None, None)]


def make_edge_case_documents(spark):
    """Build the edge-case DataFrame with null sources, conflicting names and an unorderable map."""
    ids, texts = zip(*make_edge_case_rows(), strict=True)
    sources = [("a", "b", None)[len(text or "") % 3] for text in texts]
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    extra_columns.append(F.expr("map('seen', timestamp_seconds(0)) AS tags"))
    return documents(spark, texts, ids, source=sources).select("*", *extra_columns)


def values(df, *columns):
    """Collect the given columns of a DataFrame as tuples, in a deterministic order."""
    table = df.select(*columns).toArrow()
    return sort_nulls_last(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_nulls_last(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
