"""Tests that source mixing meets its targets by sampling blocks of words from each source."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    documents,
    spark_xxhash64,
    make_edge_case_rows,
    values,
    tokenize_words,
)
from tillmark.llm.mixing import (
    MixSettings,
    SourceMix,
    allocate_capped_targets,
    permute_index,
    assign_weights_round_robin,
)

RNG = Random(8)
SOURCES = RNG.choices(["web", "books", None, "unwanted"], [70, 20, 4, 6], k=300)
# Every word is unique and encodes its document id and position.
TEXTS = [
    "\n".join(f"{doc_id}:{position}" for position in range(RNG.randrange(40)))
    for doc_id in range(300)
]
WEIGHTS = {"web": 3, "books": 1, None: 2, "absent": 5}
SETTINGS = MixSettings(budget=0.9, block_words=8, shard_blocks=100)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS, source=SOURCES).withColumn(
        "n_chars", F.length("text")
    )


@pytest.fixture(scope="module")
def mix(docs):
    return SourceMix(docs, WEIGHTS, SETTINGS)


@pytest.fixture(scope="module")
def blocks(mix):
    return values(mix.blocks(), "shard", "slot", "source", "words")


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    def compute_targets(sizes, weights, total):
        rows = [(i, size, float(weights[i])) for i, size in enumerate(sizes)]
        sources_df = spark.createDataFrame(
            rows, "lane long, source_size long, weight double"
        )
        return [
            target
            for _, target in values(
                allocate_capped_targets(sources_df, total, 2), "lane", "target"
            )
        ]

    assert compute_targets([10, 100, 1000], [1, 1, 1], Fraction(510)) == [20, 200, 290]
    assert compute_targets([10, 0, 5], [3, 1, 0], Fraction(100)) == [20, 0, 0]
    assert compute_targets(
        [10, 99, 99], [1e9, 1e-30, 3e-30], Fraction(100)
    ) == pytest.approx([20, 20, 60])


def reference_mix(source, target):
    """Yield a source's blocks up to the target: per epoch, shuffled full blocks, then the partial one."""
    words = [
        word
        for i, text in enumerate(TEXTS)
        if SOURCES[i] == source
        for word in text.split()
    ]
    blocks = [words[i : i + 8] for i in range(0, len(words), 8)]
    num_full_blocks = len(words) // 8
    for epoch in range(2):
        key = spark_xxhash64("iiq", 0, list(WEIGHTS).index(source), epoch)
        for index in range(len(blocks)):
            for shuffle_round in range(1, 49) if index < num_full_blocks else ():
                partner = (
                    spark_xxhash64("qi", key, shuffle_round) - index
                ) % num_full_blocks
                index = (
                    partner
                    if spark_xxhash64("qiq", key, shuffle_round, max(index, partner))
                    < 0
                    else index
                )
            if sampled_words := blocks[index][:target]:
                target -= len(sampled_words)
                yield sampled_words


def test_blocks_match_reference_implementation(blocks):
    sizes = Counter(
        doc_source
        for text, doc_source in zip(TEXTS, SOURCES, strict=True)
        for _ in text.split()
    )
    low, high = 0, sizes.total()
    for _ in range(80):
        middle = (low + high) / 2
        targets = {
            name: min(weight * middle, 2 * sizes[name])
            for name, weight in WEIGHTS.items()
        }
        low, high = (
            (middle, high)
            if sum(targets.values()) < 0.9 * sizes.total()
            else (low, middle)
        )
    for source, target in targets.items():
        actual = sorted(
            words for _, _, block_source, words in blocks if block_source == source
        )
        assert actual == sorted(reference_mix(source, round(target)))


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(spark, [""] * 5, source=[None, "a", "\U0001f600", "Ａ", "B"])
    weights = dict(
        values(assign_weights_round_robin(docs, [3, 1, 2]), "source", "weight")
    )
    assert weights == {"B": 3, "a": 1, "Ａ": 2, "\U0001f600": 3, None: 1}


def test_mix_supports_a_distinct_source_per_document(spark, spread_out):
    docs = spark.range(100_002).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "format_string('s%06d', id) AS source"
    )
    mix = SourceMix(docs, assign_weights_round_robin(docs, [3, 1, 2]))
    usage_counts_df = (
        mix.usage().groupBy(F.expr("doc_id % 3 AS turn"), "target", "taken").count()
    )
    assert values(usage_counts_df, "turn", "target", "taken", "count") == [
        (0, 8, 8, 33_334),
        (1, 10 / 3, 3, 33_334),
        (2, 20 / 3, 7, 33_334),
    ]
    assert mix.slots.agg(F.max("slot")).first()[0] < MixSettings().shard_blocks


@pytest.mark.parametrize("size", [1, 2, 97])
def test_each_key_selects_a_permutation(spark, size):
    permuted_cols = (
        permute_index(F.col("id"), F.lit(size), F.lit(key)).alias(key) for key in "ab"
    )
    original, first, second = zip(
        *values(spark.range(size), "id", *permuted_cols), strict=True
    )
    assert tuple(sorted(first)) == tuple(sorted(second)) == original
    assert size < 3 or original != first != second


def test_every_source_meets_its_target_to_the_nearest_word(mix, blocks):
    sizes = Counter()
    for text, source in zip(TEXTS, SOURCES, strict=True):
        sizes[source] += len(tokenize_words(text))
    remaining = 0.9 * sizes.total() - 2 * sizes[None]
    targets = {
        "web": 0.75 * remaining,
        "books": 0.25 * remaining,
        None: 2 * sizes[None],
        "unwanted": 0,
    }
    sampled_counts = Counter(
        int(word.split(":")[0]) for *_, words in blocks for word in words
    )
    usage_df = mix.usage()
    assert values(usage_df, "doc_id", "size", "source_size", "target", "taken") == [
        (
            i,
            len(tokenize_words(TEXTS[i])),
            sizes[source],
            pytest.approx(targets[source]),
            sampled_counts[i],
        )
        for i, source in enumerate(SOURCES)
    ]
    for source, target in targets.items():
        assert (
            abs(sum(len(block[3]) for block in blocks if block[2] == source) - target)
            <= 0.5
        )
    assert not any(
        node in get_physical_plan(usage_df)
        for node in ("Python", "Arrow", "ExistingRDD")
    )


def test_blocks_are_full_and_shards_are_multinomial_draws(blocks):
    assert sum(len(words) != 8 for *_, words in blocks) <= 2 * 3
    shard_sizes = Counter(shard for shard, *_ in blocks)
    assert [row[:2] for row in blocks] == [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]
    assert max(shard_sizes.values()) == 100
    web_counts = [
        sum(block[::2] == (shard, "web") for block in blocks) for shard in range(5)
    ]
    assert len(set(web_counts)) > 1 and all(50 < count < 85 for count in web_counts)


def test_no_word_repeats_until_its_source_is_exhausted(blocks):
    word_counts = Counter(word for *_, words in blocks for word in words)
    for source in ("web", "books", None):
        source_texts = (
            text
            for text, doc_source in zip(TEXTS, SOURCES, strict=True)
            if doc_source == source
        )
        counts = {
            word_counts[word] for text in source_texts for word in tokenize_words(text)
        }
        assert max(counts) - min(counts) <= 1 and max(counts) <= 2


def test_documents_match_block_words_regardless_of_partitioning(
    docs, blocks, spread_out
):
    mixed_df = SourceMix(docs.repartition(7), WEIGHTS, SETTINGS).documents()
    rows = values(mixed_df, "text", "n_chars")
    assert mixed_df.dtypes == docs.dtypes and all(
        len(text) == length for text, length in rows
    )
    word_counts = Counter(word for text, _ in rows for word in tokenize_words(text))
    assert word_counts == Counter(word for *_, words in blocks for word in words)


def test_mix_accounts_for_every_edge_case_row(unruly):
    mix = SourceMix(
        unruly, assign_weights_round_robin(unruly, [3, 1, 2]), MixSettings(budget=2)
    )
    assert all(
        taken == 2 * size for size, taken in values(mix.usage(), "size", "taken")
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == unruly.columns
    non_blank_rows = [row for row in make_edge_case_rows() if tokenize_words(row[1])]
    assert Counter(values(mixed_df, "doc_id", "text")) == Counter(2 * non_blank_rows)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_mix_handles_empty_or_blank_input(spark, texts):
    docs = documents(spark, texts, source=texts)
    mix = SourceMix(docs, assign_weights_round_robin(docs, [1]))
    assert values(mix.usage(), "target", "taken") == [(0, 0)] * len(texts)
