"""Count item co-occurrences without enumerating each owner's item pairs.

Items get dense indices (slots), and each owner's items are packed into a bitmap of 64-bit words.
Adding a word to an item's 64 counters updates a whole block of the co-occurrence matrix from one
row. Only the distinct item set is collected per owner, so its size is bounded by the catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ordering import with_row_number
from tillmark.operators.skew import lookup
from tillmark.scratch import materialize

_WORD_BITS = 64

# Every owner is assigned slot 0, so row 0 and column 0 of the matrix hold the totals.
_ALL_OWNERS_SLOT = 0

# Similarities are scaled to integers so that their sum is independent of row order. Self-similarity
# is replaced by a penalty that outweighs any sum of the others, excluding items already owned.
_SIMILARITY_SCALE = 10**9
_EXCLUSION_SCORE = -(2**62)

_BITMAP_WORDS_SQL = f"""
    transform(
        array_distinct(transform(slots, slot -> slot div {_WORD_BITS})),
        word -> named_struct(
            'word', word,
            'bits', aggregate(
                filter(slots, slot -> slot div {_WORD_BITS} = word),
                0L,
                (bits, slot) -> bits | shiftleft(1L, int(slot % {_WORD_BITS})))))
"""


def assign_item_slots(catalogue: DataFrame, item_col: str) -> DataFrame:
    """Assign a 1-based ``slot`` index to each distinct non-null value of ``item_col``."""
    return with_row_number(
        catalogue.select(item_col).dropna().distinct(), [item_col], "slot"
    )


def collect_item_sets(df: DataFrame, owner_col: str, slots: DataFrame) -> DataFrame:
    """Collect each owner's distinct item slots into a sorted ``slots`` array, including slot 0."""
    owner_slots = F.array_prepend(
        F.sort_array(F.collect_set("slot")), F.lit(_ALL_OWNERS_SLOT).cast("long")
    )
    return (
        lookup(df, slots, slots.columns[:1])
        .groupBy(owner_col)
        .agg(owner_slots.alias("slots"))
    )


def _sum_block(template: str) -> Column:
    """Build an array of sums of the SQL ``template``, one per bit position ``{at}`` of a word."""
    return F.expr(
        f"array({', '.join(f'sum({template.format(at=bit)})' for bit in range(_WORD_BITS))})"
    )


def _count_blocks(item_sets: DataFrame) -> DataFrame:
    """For each ``slot`` and ``word``, count the owners of both that slot and each slot in the word."""
    blocks = materialize(
        item_sets.groupBy("slots")
        .agg(F.count("*").alias("copies"))
        .select("copies", "slots", F.inline(F.expr(_BITMAP_WORDS_SQL)))
        .withColumn("slot", F.explode("slots"))
        .groupBy("slot", "word")
        .agg(_sum_block("copies * getbit(bits, {at})").alias("together"))
    )
    item_totals = blocks.where("word = 0").selectExpr(
        "slot", f"together[{_ALL_OWNERS_SLOT}] AS owners"
    )
    other_totals = blocks.where(F.col("slot") == _ALL_OWNERS_SLOT).select(
        "word", F.col("together").alias("other_owners")
    )
    return blocks.join(item_totals, "slot").join(other_totals, "word")


def _slot_from_bit(bit_index: Column) -> Column:
    return F.col("word") * _WORD_BITS + bit_index


def count_item_pairs(item_sets: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per ordered pair of distinct items that share at least one owner.

    ``together`` counts the owners of both the item and ``other``. ``owners`` and ``other_owners``
    count the owners of each, and ``all_owners`` counts the owners of any catalogue item.
    """
    item_col = slots.columns[0]
    blocks = _count_blocks(item_sets)
    cells = blocks.select(
        "slot",
        "word",
        "owners",
        F.posexplode(F.arrays_zip("together", "other_owners")).alias("at", "cell"),
    ).select(
        "slot", _slot_from_bit(F.col("at")).alias("other_slot"), "owners", "cell.*"
    )
    all_owners = blocks.agg(F.max("owners")).scalar()
    return (
        cells.where("together > 0 AND slot != other_slot")
        .join(slots, "slot")
        .join(
            slots.withColumnsRenamed({item_col: "other", "slot": "other_slot"}),
            "other_slot",
        )
        .select(
            item_col,
            "other",
            "together",
            "owners",
            "other_owners",
            all_owners.alias("all_owners"),
        )
    )


def compute_neighbour_scores(item_sets: DataFrame, slots: DataFrame) -> DataFrame:
    """For each owner, score every item that only other owners have.

    The score is the item's summed cosine similarity to the owner's items (Deshpande and Karypis,
    2004), plus a popularity term: its similarity to a dummy item that every owner has.
    """
    owner_col = item_sets.columns[0]
    item_col = slots.columns[0]
    item_sets = materialize(item_sets)

    def compute_similarity(pair_count: Column, bit_index: Column) -> Column:
        norm = F.sqrt("owners") * F.sqrt(F.get("other_owners", bit_index))
        cosine = F.ceil(F.try_divide(pair_count, norm) * _SIMILARITY_SCALE)
        return F.when(
            _slot_from_bit(bit_index) == F.col("slot"), _EXCLUSION_SCORE
        ).otherwise(cosine)

    similarities = _count_blocks(item_sets).select(
        "slot", "word", F.transform("together", compute_similarity).alias("similarity")
    )
    scores = (
        lookup(
            item_sets.select(owner_col, F.explode("slots").alias("slot")),
            similarities,
            ["slot"],
        )
        .groupBy(owner_col, "word")
        .agg(_sum_block("similarity[{at}]").alias("scores"))
        .select(owner_col, "word", F.posexplode("scores").alias("at", "score"))
        .where("score > 0")
        .withColumn("slot", _slot_from_bit(F.col("at")))
    )
    return lookup(scores, slots, ["slot"]).select(owner_col, item_col, "score")
