"""Tests that the trie-based Jaccard join finds the same pairs as a brute-force comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    documents,
    sort_nulls_last,
    generate_words,
    make_edge_case_rows,
    values,
    tokenize_words,
)
from tillmark.llm import jaccard_join, shingle_order
from tillmark.llm.jaccard_join import JaccardJoin, JoinSettings, drop_near_duplicates
from tillmark.llm.ragged import RaggedArray, lengths_to_offsets
from tillmark.llm.set_trie import SetTrie
from tillmark.llm.trie_routes import route

SMALL_TASK_SETTINGS = {"lane_bytes": 20_000, "tile_tokens": 2_000}


def make_shingles(text, size):
    words = [word.encode().lower() for word in tokenize_words(text)]
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def find_similar_pairs(sets, threshold):
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(sets), 2
        )
        if left_set
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(6)}"
    return words


def make_near_duplicate_corpus():
    """Build a corpus with near-threshold clusters, a chain, exact duplicates, boilerplate and short texts."""
    rng = Random(4)
    boilerplate = generate_words(rng, 25)
    chain_words = generate_words(rng, 200)
    bases = [generate_words(rng, length) for length in (12, 40, 60, 90, 150)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in bases
        for _ in range(30)
    ]
    texts += [chain_words[start : start + 46] for start in range(0, 150, 6)]
    texts += [chain_words[:length] for length in range(100, 200, 9)]
    texts += [boilerplate + generate_words(rng, rng.randrange(12)) for _ in range(50)]
    texts += [generate_words(rng, rng.randrange(8), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return [rng.choice([str, str.upper])(" ".join(words)) for words in texts] + [
        "É",
        "é",
        None,
    ]


def make_templated_texts(count, choices=10):
    """Generate word lists from a 60-word template with six variable fields."""
    rng = Random(7)
    return [
        [
            f"field{i}is{rng.randrange(choices)}" if i % 10 == 4 else f"w{i}"
            for i in range(60)
        ]
        for _ in range(count)
    ]


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of sets in each (tile, shift) comparison group of the test's joins."""
    group_sizes, original_meet = [], JaccardJoin._meet

    def record_group_sizes(join, assignments_df, outcome):
        group_sizes.extend(
            size
            for (size,) in values(
                assignments_df.groupBy("tile", "shift").count(), "count"
            )
        )
        return original_meet(join, assignments_df, outcome)

    monkeypatch.setattr(JaccardJoin, "_meet", record_group_sizes)
    return group_sizes


@settings(max_examples=300)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.sets(strategies.integers(0, 7), min_size=1),
            strategies.integers(0, 2),
            strategies.booleans(),
        ),
        max_size=12,
    ),
    strategies.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    strategies.booleans(),
)
def test_trie_search_reports_each_similar_pair_once(rows, threshold, among_stored):
    shared_tokens, unique_counts, is_stored = zip(({0, 1}, 0, True), *rows, strict=True)
    sets = [
        shared | {(i, j) for j in range(unique_counts[i])}
        for i, shared in enumerate(shared_tokens)
    ]
    tokens = RaggedArray(
        np.hstack([sorted(shared) for shared in shared_tokens]),
        lengths_to_offsets(list(map(len, shared_tokens))),
    )
    trie = SetTrie(tokens, np.array(list(map(len, sets))), np.flatnonzero(is_stored))
    results = trie.similar(
        np.flatnonzero(~np.array(is_stored)), threshold, among_stored
    )
    assert sorted(
        tuple(sorted((leaf, match_id)))
        for leaf, matches in results
        for match_id in matches
    ) == [
        (left, right)
        for left, right in find_similar_pairs(sets, threshold)
        if is_stored[left] != is_stored[right] or (is_stored[left] and among_stored)
    ]


@pytest.mark.parametrize(
    "options",
    [JoinSettings(**SMALL_TASK_SETTINGS), JoinSettings(2, 0.6)],
    ids=["small tasks", "loose"],
)
def test_components_and_link_counts_match_brute_force(spark, spread_out, options):
    texts = make_near_duplicate_corpus()
    sets = [make_shingles(text, options.shingle_words) for text in texts]
    edges = find_similar_pairs(sets, options.threshold)
    labels = reference_connected_components(len(texts), edges)
    join = JaccardJoin(documents(spark, texts), options)
    assert values(
        join.components(), "doc_id", "n_shingles", "component_id", "component_size"
    ) == [
        (doc_id, len(sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(texts)).tolist()
    assert values(join.link_counts(), "doc_id", "n_links") == list(enumerate(degrees))


def test_large_near_duplicate_cluster_uses_bounded_tiles_without_comparing_all_pairs(
    spark, meetings
):
    base = " ".join(generate_words(Random(1), 60))
    docs = documents(spark, [f"{base} copy{i}" for i in range(1000)])
    components_df = JaccardJoin(docs, JoinSettings(tile_tokens=10_000)).components()
    assert set(values(components_df, "component_id", "component_size")) == {(0, 1000)}
    assert max(meetings) < 70 and sum(meetings) < 1100


def test_replication_scales_near_linearly_for_templated_texts(spark, meetings):
    replica_counts = []
    for count in (4000, 8000):
        word_lists, first_id_by_pattern = make_templated_texts(count), {}
        # Two of these texts are similar if and only if they differ in at most one field.
        edges = [
            (
                first_id_by_pattern.setdefault(
                    (*words[:field], None, *words[field + 1 :]), doc_id
                ),
                doc_id,
            )
            for doc_id, words in enumerate(word_lists)
            for field in range(4, 60, 10)
        ]
        labels = reference_connected_components(
            count, [edge for edge in edges if edge[0] != edge[1]]
        )
        components_df = JaccardJoin(
            documents(spark, list(map(" ".join, word_lists)))
        ).components()
        assert values(components_df, "doc_id", "component_id") == list(
            enumerate(labels)
        )
        assert max(meetings) < 1000 and sum(meetings) < 4 * count
        replica_counts.append(sum(meetings))
        meetings.clear()
    assert replica_counts[1] < 2.5 * replica_counts[0]


def test_edges_between_routed_and_unrouted_sets_are_preserved(spark, monkeypatch):
    rng, routed_fractions = Random(5), []

    def record_routed_fraction(sets_df, *args):
        routes = route(sets_df, *args)
        routed_fractions.append(routes.routed.count() / sets_df.count())
        return routes

    monkeypatch.setattr(jaccard_join, "route", record_routed_fraction)
    word_lists = [
        words[: rng.randrange(54, 61)] for words in make_templated_texts(700, choices=5)
    ]
    texts = [
        " ".join(apply_random_edits(rng, words, rng.random() < 0.2))
        for words in word_lists
    ]
    edges = find_similar_pairs(
        [make_shingles(text, 5) for text in texts], Fraction(3, 4)
    )
    components_df = JaccardJoin(
        documents(spark, texts), JoinSettings(tile_tokens=9000)
    ).components()
    labels = reference_connected_components(len(texts), edges)
    assert values(components_df, "doc_id", "component_id") == list(enumerate(labels))
    assert 0 < routed_fractions[0] < 1


def test_similar_routed_sets_share_a_trie_node_within_capacity(spark):
    rng, threshold = Random(6), Fraction(3, 4)
    sets = [set(rng.sample(range(11), rng.randrange(1, 6))) for _ in range(200)]
    sets_df = spark.createDataFrame(
        [
            (i, len(tokens), 1, i // 2, 1, 1 + i % 6, sorted(tokens))
            for i, tokens in enumerate(sets)
        ],
        "set_id long, size long, weight long, label long, smallest long, budget long,"
        " tokens array<long>",
    )
    routes = route(
        sets_df.drop("tokens"),
        sets_df.select("set_id", "tokens"),
        threshold,
        capacity=12,
    )
    paths = {set_id: set() for (set_id,) in values(routes.routed, "set_id")}
    for set_id, path in values(routes.seats, "set_id", "path"):
        paths[set_id].add(path)
    expected_pairs = [
        (left, right)
        for left, right in find_similar_pairs(sets, threshold)
        if left in paths and right in paths and left // 2 != right // 2
    ]
    assert len(expected_pairs) > 50 and all(
        paths[left] & paths[right] for left, right in expected_pairs
    )
    assert len(paths) < len(sets) and all(
        len(set_paths) <= 1 + set_id % 6 for set_id, set_paths in paths.items()
    )
    assert max(values(routes.seats.groupBy("path").count(), "count")) <= (12,)


def test_relays_reduce_lookups_without_changing_shingle_order(spark, monkeypatch):
    lookup_counts = []
    original_answered = shingle_order._answered

    def record_lookup_count(lookups_df):
        lookup_counts.append(lookups_df.count())
        return original_answered(lookups_df)

    def collect_ordered_shingles():
        ordered_df = shingle_order.order_shingles_by_frequency(
            docs, 5, Fraction(3, 4), lane_bytes=2000
        )
        return values(ordered_df, "key.doc_id", "size", "tokens")

    monkeypatch.setattr(shingle_order, "_answered", record_lookup_count)
    docs = documents(spark, make_near_duplicate_corpus())
    relayed_rows = collect_ordered_shingles()
    monkeypatch.setattr(shingle_order, "_QUESTION_BYTES", 0)
    assert relayed_rows == collect_ordered_shingles() and any(
        tokens for *_, tokens in relayed_rows
    )
    assert 4 * lookup_counts[0] < lookup_counts[1]


def test_shingle_ordering_balances_partitions_and_shuffles_texts_once(spark):
    docs = documents(spark, [" ".join(words) for words in make_templated_texts(2000)])
    ordered_df = shingle_order.order_shingles_by_frequency(
        docs, 5, Fraction(3, 4), lane_bytes=20_000
    )
    with_partition_df = ordered_df.selectExpr("spark_partition_id() AS task", "*")
    rows_per_task = np.bincount([row.task for row in with_partition_df.collect()])
    assert len(rows_per_task) == 8 and rows_per_task.max() < 1.3 * rows_per_task.mean()
    plan = get_physical_plan(with_partition_df).partition("== Initial Plan ==")[0]
    assert "hashpartitioning" not in plan and "ReusedExchange" in plan


def test_duplicate_rows_exceeding_lane_size_are_collapsed_to_two_then_restored(
    spark, monkeypatch
):
    rng = Random(2)
    row_counts = []
    original_ordered_in_lanes = shingle_order._ordered_in_lanes

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_ordered_in_lanes(df, *args)

    monkeypatch.setattr(shingle_order, "_ordered_in_lanes", record_row_count)
    base_text, unrelated_text = (" ".join(generate_words(rng, 60)) for _ in range(2))
    rows = [
        (1, f"{base_text} more"),
        *[(2, base_text)] * 300,
        *[(3, None)] * 5,
        *[(None, unrelated_text)] * 200,
    ]
    ids, texts = zip(*rows, strict=True)
    components_df = JaccardJoin(
        documents(spark, texts, ids), JoinSettings(**SMALL_TASK_SETTINGS)
    ).components()
    assert row_counts == [7]
    assert values(
        components_df, "doc_id", "n_shingles", "component_id", "component_size"
    ) == [
        (1, 57, 1, 301),
        *[(2, 56, 1, 301)] * 300,
        *[(3, 0, 3, 1)] * 5,
        *[(None, 56, None, 200)] * 200,
    ]


def test_deduplication_preserves_columns_and_texts_without_words(unruly):
    deduplicated_df = drop_near_duplicates(unruly)
    dropped = {(4, "ONE"), (6, "two\n\nwords "), (None, "one")}
    assert deduplicated_df.columns == unruly.columns
    assert values(deduplicated_df, "doc_id", "text") == sort_nulls_last(
        set(make_edge_case_rows()) - dropped
    )


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_join_handles_empty_or_blank_input(spark, texts):
    components_df = JaccardJoin(documents(spark, texts)).components()
    assert values(components_df, "component_id", "n_shingles") == [
        (i, 0) for i in range(len(texts))
    ]


def test_invalid_threshold_is_rejected():
    with pytest.raises(ValueError):
        JoinSettings(threshold=0)
