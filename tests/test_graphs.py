"""Tests graph jobs against brute force on small graphs with hubs, chains and degenerate edges."""

from collections import Counter
from random import Random

import pytest

from tests.helpers import make_table_df, rows_moved, collect_sorted_rows, run_sql
from tillmark.operators import graph
from tillmark.operators.school import curriculum, social
from tillmark.queries import school

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def load_graph(data_dir, kind):
    nodes = [
        name
        for (name,) in collect_sorted_rows(
            run_sql(data_dir, "SELECT nickname FROM peers")
        )
    ]
    edges = collect_sorted_rows(
        run_sql(data_dir, f"SELECT peer1, peer2 FROM peer_links WHERE kind = '{kind}'")
    )
    return nodes, edges


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if a in components and b in components:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def reference_pagerank(nodes, edges, iterations):
    adjacency = {
        n: {b for a, b in edges if a == n and b != n} & set(nodes) or nodes
        for n in nodes
    }
    scores = dict.fromkeys(nodes, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for node, targets in adjacency.items():
            contributions.update(dict.fromkeys(targets, scores[node] / len(targets)))
        scores = {node: 0.15 + 0.85 * contributions[node] for node in nodes}
    return scores


def make_graph_dfs(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "source long, target long"),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_friend_circles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_connected_components(*load_graph(data_dir, "friend"))
    assert collect_sorted_rows(school.friend_circles(spark, data_dir)) == expected


def test_connected_components_with_long_chain_star_and_degenerate_edges(spark):
    chain = [(i, i + 1) for i in range(400)]
    star = [(i, 500) for i in range(501, 700)]
    edges = [
        *chain,
        *star,
        (701, 700),
        (700, 701),
        (702, 702),
        (703, -1),
        (-1, 704),
        (None, 705),
    ]
    components = graph.connected_components(*make_graph_dfs(spark, range(710), edges))
    assert collect_sorted_rows(components) == reference_connected_components(
        range(710), edges
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_reviewer_influence(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_pagerank(
        *load_graph(data_dir, "recommendation"), iterations=20
    )
    scores = dict(collect_sorted_rows(school.reviewer_influence(spark, data_dir)))
    assert scores == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize(
    "links",
    [[(0, i) for i in range(40)] + [(3, 0), (3, 0), (4, 5), (5, 99), (None, 1)], []],
    ids=["a hub in several lanes", "no edges"],
)
def test_page_rank(spark, links):
    scores = graph.page_rank(
        *make_graph_dfs(spark, range(45), links), iterations=3, lane_edges=6
    )
    assert dict(collect_sorted_rows(scores)) == pytest.approx(
        reference_pagerank(list(range(45)), links, 3), rel=1e-10
    )


@pytest.mark.parametrize("iterations", [0, 6])
def test_page_rank_leaks_no_cached_rdds_across_checkpoints(
    spark, spread_out, iterations
):
    rng, nodes = Random(1), list(range(45))
    edges = [
        (rng.choice([0, 1, rng.choice(nodes)]), rng.choice(nodes)) for _ in range(120)
    ]
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    scores = graph.page_rank(
        *make_graph_dfs(spark, nodes, edges), iterations, lane_edges=6
    )
    assert dict(collect_sorted_rows(scores)) == pytest.approx(
        reference_pagerank(nodes, edges, iterations), rel=1e-10
    )
    assert set(get_cached_rdds()) <= cached_before


def test_page_rank_iteration_shuffles_only_contribution_sums(spark, spread_out):
    nodes = spark.range(20_000).toDF("node")
    ring = spark.range(500).selectExpr("id AS source", "(id + 1) % 500 AS target")

    def measure_page_rank(iterations):
        with rows_moved(spark) as metrics:
            graph.page_rank(nodes, ring, iterations)
        return metrics

    four_iterations = measure_page_rank(4)
    eight_iterations = measure_page_rank(8)
    # Four shuffles of contribution sums, plus one to join the checkpointed sums back to the edges.
    assert eight_iterations.shuffled - four_iterations.shuffled < 5.1 * 500
    assert eight_iterations.wrote - four_iterations.wrote == 500


def test_task_depth_is_unbounded_and_null_for_cycles_and_their_descendants(spark):
    chain = [(f"T{i}", f"T{i - 1}") for i in range(300)]
    tasks = make_table_df(
        spark, "tasks", [*chain, ("a", "b"), ("b", "a"), ("c", "a"), ("d", "d")]
    )
    expected = {f"T{i}": i for i in range(300)} | dict.fromkeys("abcd")
    assert dict(collect_sorted_rows(curriculum.task_depth(tasks))) == expected


def get_recommended_reviewers(spark, friendships, recommendations):
    edges = [("friend", *edge) for edge in friendships] + [
        ("recommendation", *edge) for edge in recommendations
    ]
    peer_links = make_table_df(
        spark, "peer_links", [(i, *edge) for i, edge in enumerate(edges)]
    )
    return collect_sorted_rows(social.find_recommended_reviewers(peer_links))


@pytest.mark.parametrize("seed", range(3), ids=["one hub", "two hubs", "three hubs"])
def test_recommended_reviewers_with_hub_nodes(spark, seed):
    rng = Random(seed)
    names = [f"p{i}" for i in range(40)]
    skewed_names = names + names[:2] * 8
    friendships = [(rng.choice(skewed_names), rng.choice(names)) for _ in range(70)]
    recommendations = [
        (rng.choice(skewed_names), rng.choice(names[: 6 + 12 * seed]))
        for _ in range(90)
    ]
    for hub in names[: 1 + seed]:
        friendships += [(hub, name) for name in rng.sample(names, 30)]
        recommendations += [(hub, name) for name in rng.sample(names, 30)]
    expected = []
    for peer in names:
        friends = {a for a, b in friendships if b == peer} | {
            b for a, b in friendships if a == peer
        }
        votes = Counter(
            reviewer
            for voter, reviewer in recommendations
            if voter in friends and reviewer != peer
        )
        expected += [
            (peer, reviewer, n)
            for reviewer, n in votes.items()
            if n == max(votes.values())
        ]
    assert get_recommended_reviewers(spark, friendships, recommendations) == sorted(
        expected
    )


def test_recommended_reviewers_shuffle_scales_linearly_with_hub_degree(spark):
    def count_shuffled_rows(degree):
        friendships = [(hub, f"friend{i}") for hub in "ab" for i in range(degree)]
        recommendations = [
            (hub, f"reviewer{i % degree}") for hub in "ab" for i in range(degree + 1)
        ]
        with rows_moved(spark) as metrics:
            top_reviewers = get_recommended_reviewers(
                spark, friendships, recommendations
            )
        assert [row[1:] for row in top_reviewers] == [("reviewer0", 4)] * degree
        return metrics.shuffled

    assert count_shuffled_rows(2000) < 2.1 * count_shuffled_rows(1000)
