"""Test distributed ordering, skew and co-occurrence operators against plain Python results."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tillmark.operators import skew
from tillmark.operators.cooccurrence import (
    collect_item_sets,
    assign_item_slots,
    compute_neighbour_scores,
    count_item_pairs,
)
from tillmark.operators.ordering import (
    RANGE_COLUMN,
    partition_by_range,
    with_row_number,
    with_previous_value,
    with_running_totals,
    with_exclusive_running_total,
)

pytestmark = pytest.mark.usefixtures("spread_out")

RNG = Random(3)
ROWS = [
    (i * 7, RNG.choice("aaaaaabc"), RNG.choice([None] * 12 + [1, 2, 5]))
    for i in range(300)
] + [(-1, "rare", 9), (9999, "rare", None)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, key string, value long")


def test_row_numbers_are_contiguous_across_range_partitions(rows):
    numbered_df = with_row_number(rows, ["key", F.desc("id")], "position", after=10)
    expected = sorted(ROWS, key=lambda row: (row[1], -row[0]))
    assert collect_sorted_rows(numbered_df.select("position", "id")) == [
        (position, row[0]) for position, row in enumerate(expected, start=11)
    ]


def test_exclusive_running_total_accumulates_ties_row_by_row(rows):
    offsets_df = with_exclusive_running_total(
        rows.withColumn("size", F.lit(2)), ["key"], "size", "start"
    )
    expected = [(2 * i, key) for i, key in enumerate(sorted(row[1] for row in ROWS))]
    assert collect_sorted_rows(offsets_df.select("start", "key")) == expected


def test_hot_key_spans_multiple_range_partitions(rows):
    partitioned_df = partition_by_range(rows, ["key", "id"])
    assert (
        partitioned_df.where("key = 'a'").select(RANGE_COLUMN).distinct().count() >= 3
    )


def test_running_totals_include_ties(rows):
    order_by = [F.floor(F.col("id") / 100)]
    totals_df = with_running_totals(
        partition_by_range(rows, order_by), order_by, {"total": F.zeroifnull("value")}
    )
    assert dict(collect_sorted_rows(totals_df.select("id", "total"))) == {
        row_id: sum(
            value or 0
            for other_id, _, value in ROWS
            if other_id // 100 <= row_id // 100
        )
        for row_id, _, _ in ROWS
    }


def test_previous_value_is_forward_filled_across_ranges_without_values(rows):
    expected, last_non_null = {}, {}
    for row_id, group, value in sorted(ROWS):
        expected[row_id] = last_non_null.get(group)
        last_non_null[group] = last_non_null.get(group) if value is None else value
    filled_df = with_previous_value(
        partition_by_range(rows, ["id"]), ["key"], "value", "previous"
    )
    assert dict(collect_sorted_rows(filled_df.select("id", "previous"))) == expected


@pytest.mark.parametrize("threshold", ["1000", "2"], ids=["cut by Spark", "salted"])
def test_top_n_per_group(rows, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_df = skew.top_n_per_group(rows, ["key"], [F.desc("id")], 4)
    assert collect_sorted_rows(top_df.select("key", "place", "id")) == [
        (group, rank, row_id)
        for group in sorted({row[1] for row in ROWS})
        for rank, row_id in enumerate(
            sorted(row_id for row_id, key, _ in ROWS if key == group)[:-5:-1], 1
        )
    ]


@pytest.fixture
def holdings(spark):
    """Build per-owner item sets with enough sparse item IDs to span three bitset words."""
    rng = Random(5)
    items = [i * 1009 - 500 for i in range(150)]
    items_by_owner = {
        owner: set(rng.sample(items[:140], rng.randint(1, 9))) for owner in range(60)
    }
    duplicated_rows = [
        (owner, item) for owner, owned in items_by_owner.items() for item in owned
    ] * 2
    slots = assign_item_slots(
        spark.createDataFrame([(item,) for item in [*items, None]], "item long"), "item"
    )
    item_sets = collect_item_sets(
        spark.createDataFrame(duplicated_rows, "owner long, item long"), "owner", slots
    )
    return items_by_owner, (item_sets, slots)


def test_pair_counts_match_brute_force(holdings):
    items_by_owner, args = holdings
    owner_counts = Counter(item for items in items_by_owner.values() for item in items)
    pair_counts = Counter(
        pair for items in items_by_owner.values() for pair in permutations(items, 2)
    )
    assert collect_sorted_rows(count_item_pairs(*args)) == sorted(
        (a, b, count, owner_counts[a], owner_counts[b], len(items_by_owner))
        for (a, b), count in pair_counts.items()
    )


def test_neighbour_scores_sum_cosine_similarities(holdings):
    items_by_owner, args = holdings
    owners = {
        item: {o for o in items_by_owner if item in items_by_owner[o]}
        for item in set().union(*items_by_owner.values())
    }

    def compute_score(items, candidate):
        owner_sets = [set(items_by_owner), *(owners[item] for item in items)]
        candidate_owners = owners[candidate]
        return sum(
            len(s & candidate_owners) / (len(s) * len(candidate_owners)) ** 0.5
            for s in owner_sets
        )

    expected = {
        (o, item): compute_score(owned, item)
        for o, owned in items_by_owner.items()
        for item in owners.keys() - owned
    }
    scores = {
        (o, item): value / 1e9
        for o, item, value in collect_sorted_rows(compute_neighbour_scores(*args))
    }
    assert scores == pytest.approx(expected, abs=1e-7)
