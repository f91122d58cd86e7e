"""Mix sources to target weights in fixed-size word blocks, using only built-in Spark functions.

1. Concatenate each source's documents and split them into fixed-length blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Assign a source's n-th slot the n-th block of a pseudorandom permutation, reseeded every epoch.
4. Join slots to blocks on the block index.

Nothing is grouped or ordered by source alone, so a very large source does not cause skew. Only
sizes and offsets are shuffled until the text itself is requested. Per-source metadata is stored in
a DataFrame, so there can be as many sources as documents.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.llm.documents import (
    FLAT_KEY_COLUMNS,
    deduplicate_rows,
    row_key,
    text_or_empty,
    flatten_key,
)
from tillmark.operators.ordering import with_row_number, with_exclusive_running_total
from tillmark.operators.skew import lookup, get_shuffle_partitions
from tillmark.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 48
# Source index (``lane``) shared by all sources that have no weight.
_UNWEIGHTED = -1

# A source-to-weight mapping, or a DataFrame with one row per ``source``, holding its unique
# zero-based index ``lane`` and its ``weight``.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a source mix.

    ``budget`` is the output size as a multiple of the corpus size. ``max_epochs`` caps each
    source's contribution as a multiple of that source's size.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"not a possible mix: {self}")


def assign_weights_round_robin(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last.

    Returns each ``source`` with its zero-based sort position as ``lane``, and its ``weight``.
    """
    sources = docs.select(F.col("source").cast("string")).distinct()
    weight_idx = F.try_mod("lane", F.lit(len(pattern))).cast("int")
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "lane", after=-1)
    return ranked.withColumn(
        "weight", F.get(array_literal(map(float, pattern), "double"), weight_idx)
    )


def _build_weights_df(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights
    entries = [
        {"source": source, "lane": source_idx, "weight": float(weight)}
        for source_idx, (source, weight) in enumerate(weights.items())
    ]
    schema = "array<struct<source: string, lane: bigint, weight: double>>"
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    )


def allocate_capped_targets(
    sources: DataFrame, total: Fraction, max_epochs: int
) -> DataFrame:
    """Add ``target``: ``total`` split by ``weight``, capped at ``max_epochs * source_size``.

    The excess from capped sources is redistributed to the rest until no more sources hit their cap.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    # Sum weights as integer multiples of a power of two, so the result is exact in any order.
    exponent = F.greatest(F.floor(F.log2(weight)) - 54, F.lit(-1074))
    mantissa = (weight / F.pow(F.lit(2), exponent)).cast("long").cast("decimal(20)")
    share, prev_capped_words = F.lit(0.0), -1
    while True:
        groups = (
            sources.where(weight > 0)
            .groupBy((cap <= share).alias("is_full"), exponent.alias("power"))
            .agg(F.sum(cap).alias("words"), F.sum(mantissa).alias("multiple"))
            .collect()
        )
        capped_words = sum(row.words for row in groups if row.is_full)
        uncapped_weight = sum(
            int(row.multiple) * Fraction(2) ** row.power
            for row in groups
            if not row.is_full
        )
        if capped_words <= prev_capped_words or not uncapped_weight:
            target = F.when(weight > 0, F.least(cap.cast("double"), share))
            return sources.withColumn("target", F.zeroifnull(target))
        share = float(total - capped_words) * weight / float(uncapped_weight)
        prev_capped_words = capped_words


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and
    computes each index independently, without a sort.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - position, size)
        should_swap = F.xxhash64(key, round_num, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _source_join_key() -> Column:
    """Return ``name``, a non-null join key for ``source`` that distinguishes null from empty."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("name")


def _explode_ranges(df: DataFrame, chunk_size: int, output_col: str) -> DataFrame:
    """Explode each ``[start, stop)`` range into rows, repartitioned in chunks of ``chunk_size``."""
    last = F.col("stop") - 1
    return (
        df.where("start < stop")
        .withColumn("first", F.explode(F.sequence("start", last, F.lit(chunk_size))))
        .repartition(get_shuffle_partitions(df), "lane", "first")
        .withColumn(
            output_col,
            F.explode(
                F.sequence("first", F.least(F.col("first") + chunk_size - 1, last))
            ),
        )
    )


def _with_start_offset(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``start``, the exclusive running total of ``size`` within each source."""
    offsets_df = with_exclusive_running_total(df, ["lane", *order_by], "size", "start")
    source_offsets = materialize(
        offsets_df.groupBy("lane").agg(F.min("start").alias("origin"))
    )
    return (
        lookup(offsets_df, source_offsets, ["lane"])
        .withColumn("start", F.col("start") - F.col("origin"))
        .drop("origin")
    )


def _cut(pattern: str) -> Column:
    """Extract the matches of ``pattern`` from the text and return a slice for each of ``spans``."""

    def slice_by_spans(words: Column) -> Column:
        return F.transform(
            "spans", lambda span: F.slice(words, span.first_word + 1, span.n_words)
        )

    # Wrap the matches in a single-element array so the regex runs once per row, not once per span.
    return F.transform(
        F.array(F.regexp_extract_all("row.text", F.lit(pattern), 0)), slice_by_spans
    )[0]


class SourceMix:
    """A mix of ``docs`` in which each ``source`` contributes words in proportion to its weight.

    Null is treated as a regular source, and sources missing from ``weights`` are excluded. Each
    source contributes its target rounded to whole words, sampled without replacement within each
    epoch. Documents with no words are never sampled, and duplicate rows count separately. The
    result depends only on the rows and the settings.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ):
        weights = _build_weights_df(docs.sparkSession, weights)
        if not weights.where("weight < 0").isEmpty():
            raise ValueError("weights must not be negative")
        self._docs, self._settings = docs, settings

        word_count = (
            F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        keyed_docs = docs.select(
            row_key(docs),
            F.col("source").cast("string"),
            word_count,
            _source_join_key(),
        )
        doc_sizes = materialize(
            lookup(
                keyed_docs, weights.select(_source_join_key(), "lane"), ["name"], "left"
            )
            .fillna({"lane": _UNWEIGHTED})
            .drop("name")
        )
        sources = materialize(
            doc_sizes.groupBy("lane")
            .agg(F.sum("size").alias("source_size"))
            .join(weights.select("lane", "weight"), "lane", "left")
        )
        total = Fraction(str(settings.budget)) * (
            sources.agg(F.sum("source_size")).first()[0] or 0
        )
        self._sources = self._with_quota(
            allocate_capped_targets(sources, total, settings.max_epochs)
        )
        self._stream = _with_start_offset(doc_sizes, ["key"])

    def _with_quota(self, sources: DataFrame) -> DataFrame:
        """Add ``words`` (rounded target), ``blocks`` (per epoch) and ``quota`` (blocks to sample).

        An epoch may end with a partial block.
        """
        block_words = self._settings.block_words

        def count_blocks(words_expr: str) -> Column:
            return F.expr(f"({words_expr} + {block_words - 1}) div {block_words}")

        full_epochs = F.expr("words div greatest(source_size, 1)")
        quota = full_epochs * F.col("blocks") + count_blocks(
            "words % greatest(source_size, 1)"
        )
        return sources.withColumns(
            {
                "words": F.rint("target").cast("long"),
                "blocks": count_blocks("source_size"),
            }
        ).withColumn("quota", quota)

    def _with_source(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given source metadata ``columns`` by joining on the source index, ``lane``."""
        return lookup(df, self._sources.select("lane", *columns), ["lane"])

    def _draws(self) -> DataFrame:
        """Return each source's ``draw`` numbers and the ``shard`` each draw is assigned to.

        Random sampling alone would miss the targets and could exceed ``max_epochs``, so draws are
        capped at each source's quota and any shortfall is filled in trailing shards.
        """
        shard_blocks = self._settings.shard_blocks
        seed = F.lit(self._settings.seed)
        quotas = self._sources.select("lane", "quota")
        slot_count = quotas.agg(F.sum("quota")).first()[0] or 0
        samples = self._docs.sparkSession.range(slot_count).select(
            F.expr(f"id div {shard_blocks}").alias("shard"),
            F.pmod(F.xxhash64(seed, "id"), F.lit(slot_count)).alias("ticket"),
        )
        quota_ranges = with_exclusive_running_total(quotas, ["lane"], "quota", "start")
        quota_ranges = quota_ranges.withColumn("stop", F.expr("start + quota"))
        # Force a sort-merge join. Spark would otherwise estimate the exploded size from the few
        # source rows and broadcast it.
        source_lookup = _explode_ranges(quota_ranges, shard_blocks, "ticket").hint(
            "merge"
        )
        counts = materialize(
            samples.join(source_lookup, "ticket")
            .groupBy("shard", "lane")
            .agg(F.count("*").alias("size"))
        )
        sampled_ranges = self._with_source(
            _with_start_offset(counts, ["shard"]), "quota"
        ).selectExpr(
            "lane",
            "start",
            "least(start + size, quota) AS stop",
            f"shard * {shard_blocks} AS place",
        )
        shortfalls = (
            quotas.join(
                counts.groupBy("lane").agg(F.sum("size").alias("start")), "lane", "left"
            )
            .fillna({"start": 0})
            .withColumn("owed", F.expr("quota - start"))
            .where("owed > 0")
        )
        first_trailing_shard = -(-slot_count // shard_blocks)
        trailing_ranges = with_exclusive_running_total(
            shortfalls, ["lane"], "owed", "place"
        ).selectExpr(
            "lane",
            "start",
            "quota AS stop",
            f"place + {first_trailing_shard * shard_blocks} AS place",
        )
        return _explode_ranges(
            sampled_ranges.union(trailing_ranges), shard_blocks, "draw"
        ).selectExpr(
            f"(place + draw - start) div {shard_blocks} AS shard", "lane", "draw"
        )

    @cached_property
    def slots(self) -> DataFrame:
        """The ``block`` assigned to each ``shard`` and ``slot``, with its ``epoch`` and ``length``.

        A block is partial only at the end of a source or where the source reaches its target.
        """
        block_words = self._settings.block_words
        seed = F.lit(self._settings.seed)
        source_size = F.col("source_size")
        epoch = F.col("epoch")
        index = F.col("index")
        full_blocks = F.expr(f"source_size div {block_words}")
        source_idx = (F.col("lane") % 2**31).cast("int")
        block = permute_index(index, full_blocks, F.xxhash64(seed, source_idx, epoch))
        epoch_words = F.least(source_size, F.col("words") - epoch * source_size)
        slot_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(seed, source_idx, "draw"), "lane", "draw"
        )
        # Materialize the draws. Spark would otherwise estimate their size from the few count rows
        # they are exploded from and broadcast them.
        draws = materialize(self._draws())
        return materialize(
            self._with_source(draws, "source_size", "words", "blocks")
            .repartition(get_shuffle_partitions(self._docs), "shard")
            .withColumns(
                {"epoch": F.expr("draw div blocks"), "index": F.expr("draw % blocks")}
            )
            .select(
                "shard",
                (F.row_number().over(slot_window) - 1).alias("slot"),
                "lane",
                "epoch",
                F.when(index < full_blocks, block).otherwise(index).alias("block"),
                F.least(F.lit(block_words), epoch_words - index * block_words).alias(
                    "length"
                ),
            )
        )

    def spans(self) -> DataFrame:
        """Return the span each slot samples from each document: ``n_words`` from ``first_word``."""
        block_words = self._settings.block_words
        start = F.col("start")
        blocks = F.expr(
            f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
        )
        span_start = F.greatest(start, F.col("block") * block_words)
        span_stop = F.least(
            start + F.col("size"), F.col("block") * block_words + F.col("length")
        )
        return (
            self._stream.where("size > 0")
            .withColumn("block", F.explode(blocks))
            .join(self.slots, ["lane", "block"])
            .withColumns(
                {"first_word": span_start - start, "n_words": span_stop - span_start}
            )
            .where("n_words > 0")
        )

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words sampled, including repeats. Unweighted sources share one
        combined ``source_size``.
        """
        position_cols = ["lane", "start", "size"]
        sampled_counts = (
            self.spans()
            .groupBy("key", *position_cols)
            .agg(F.sum("n_words").alias("taken"))
        )
        usage_df = lookup(
            self._stream, sampled_counts, ["key", *position_cols], "left"
        ).fillna({"taken": 0})
        return self._with_source(usage_df, "source_size", "target").select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _rows_with_spans(self, *extra_cols: Column | str) -> DataFrame:
        """Return each document's ``row`` and ``spans``, once per epoch that samples from it."""
        span = F.struct("first_word", "n_words", *extra_cols)
        doc_spans = (
            self.spans()
            .groupBy("key", "source", "start", "size", "epoch")
            .agg(
                F.sort_array(F.collect_list(span)).alias("spans"),
                F.sum("n_words").alias("taken"),
            )
        )
        return flatten_key(doc_spans).join(
            deduplicate_rows(self._docs), FLAT_KEY_COLUMNS
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot``, ``source`` and ``words``."""
        span_words = self._rows_with_spans("shard", "slot").select(
            "source",
            "start",
            F.inline(F.arrays_zip("spans", _cut(_WORD_PATTERN).alias("words"))),
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "words")))
        return span_words.groupBy("spans.shard", "spans.slot", "source").agg(
            F.flatten(sorted_spans["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the columns of ``docs``, one row per sampled document and epoch.

        If an epoch samples only some of a document's blocks, the text contains only their words and
        ``n_chars``, if present, is updated to the new length.
        """
        row = F.col("row")
        is_complete = F.col("taken") == F.col("size")
        partial_text = F.array_join(F.flatten(_cut(_WORD_AND_SPACE_PATTERN)), "")
        sampled_docs = self._rows_with_spans().withColumn(
            "part", F.when(~is_complete, partial_text)
        )
        partial_row = row.withField("text", F.col("part"))
        if "n_chars" in self._docs.columns:
            data_type = self._docs.schema["n_chars"].dataType
            partial_row = partial_row.withField(
                "n_chars", F.length("part").cast(data_type)
            )
        return sampled_docs.select(
            F.when(is_complete, row).otherwise(partial_row).alias("row")
        ).select("row.*")
