"""Iterative graph algorithms that truncate lineage by checkpointing to shared storage."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.skew import lookup, get_shuffle_partitions
from tillmark.scratch import materialize, materialize_with_metric

# Target edge count per source and salt (the "lane" column), so high-degree nodes span tasks.
_EDGES_PER_SALT = 10_000
_SALTED_NODE_KEY = ("node", "lane")
# Iterations between score checkpoints, which bounds recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` edge and its reverse in a single scan."""
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    return edges.select(F.inline(F.array(F.struct("source", "target"), reverse)))


def filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in ``nodes``, excluding self-loops."""
    for endpoint in ("source", "target"):
        edges = lookup(
            edges, nodes.select(F.col("node").alias(endpoint)), [endpoint], "left_semi"
        )
    return edges.where("source != target")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest member) and the component ``size``.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): every node merges into the node
    with the lowest hash within two hops. One iteration collapses a star and shrinks a path by a
    constant factor, and the edge count never increases.
    """
    mappings = []
    remaining_edges = filter_edges_by_nodes(edges, nodes)
    for seed in count():
        remaining_edges, edge_count = materialize_with_metric(
            remaining_edges, F.count("*")
        )
        if edge_count == 0:
            break
        mapping = materialize(
            _find_two_hop_minimum(symmetrize_edges(remaining_edges), seed)
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges, "source", mapping), "target", mapping
        )
        remaining_edges = (
            contracted.where("source != target")
            .select(
                F.least("source", "target").alias("source"),
                F.greatest("source", "target").alias("target"),
            )
            .distinct()
        )

    # The mappings shrink with each iteration, so composing them in reverse order is cheapest.
    identity_mapping = nodes.select("node", F.col("node").alias("root"))
    roots = materialize(
        reduce(
            lambda acc, earlier_mapping: _relabel_nodes(earlier_mapping, "root", acc),
            reversed([identity_mapping, *mappings]),
        )
    )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["root"]).drop("root")


def _find_two_hop_minimum(edges: DataFrame, seed: int) -> DataFrame:
    source_key, target_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    one_hop_min = edges.groupBy("target").agg(
        F.min(F.least(source_key, target_key)).alias("lowest")
    )
    return (
        lookup(edges, one_hop_min, ["target"])
        .groupBy(F.col("source").alias("node"))
        .agg(F.min("lowest")["node"].alias("root"))
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by the root that it was merged into, if any."""
    replacements = mapping.select(
        F.col("node").alias(column), F.col("root").alias("_merged")
    )
    return (
        lookup(rows, replacements, [column], "left")
        .withColumn(column, F.coalesce("_merged", column))
        .drop("_merged")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    lane_edges: int = _EDGES_PER_SALT,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in exactly ``iterations`` iterations.

    Scores average 1. Dangling nodes distribute their score uniformly over all nodes. Since the
    total is constant, the uniform share is derived from the score not propagated along edges.

    Edges are partitioned once. Each iteration shuffles only the sums per target, which end up
    co-partitioned with that target's outgoing edges. Between checkpoints the sums are cached with
    their lineage, so lost partitions can be recomputed.
    """
    valid_edges = materialize(filter_edges_by_nodes(edges.distinct(), nodes))
    out_degrees = valid_edges.groupBy("source").agg(F.count("*").alias("degree"))
    salt = F.pmod(F.xxhash64("target"), F.ceil(F.col("degree") / lane_edges))
    adjacency, overflow_count = materialize_with_metric(
        lookup(valid_edges, out_degrees, ["source"])
        .groupBy(F.col("source").alias("node"), salt.alias("lane"), "degree")
        .agg(F.collect_list("target").alias("targets")),
        F.count_if(F.col("lane") > 0),
    )
    node_count, uniform_share = nodes.count(), 1.0
    received = adjacency.select("node", F.lit(0.0).alias("received")).limit(0)
    with ExitStack() as adjacency_caches, ExitStack() as iteration_caches:
        primary_targets = adjacency.withColumn(
            "targets", F.expr("if(lane = 0, targets, NULL)")
        )
        primary = adjacency_caches.enter_context(
            _cached(_repartition_and_sort(primary_targets, "node"))
        )
        overflow_targets = _repartition_and_sort(
            adjacency.where("lane > 0").drop("degree"), *_SALTED_NODE_KEY
        )
        overflow = (
            adjacency_caches.enter_context(_cached(overflow_targets))
            if overflow_count
            else None
        )
        for iterations_left in reversed(range(iterations if node_count else 0)):
            damped_score = (F.zeroifnull("received") + uniform_share) * damping
            sums = _sum_contributions(
                primary.join(received, "node", "left"), damped_score, overflow
            )
            if iterations_left % _CHECKPOINT_INTERVAL:
                received = iteration_caches.enter_context(_cached(sums))
                (total,) = received.agg(F.sum("received")).first()
            else:
                received, total = materialize_with_metric(sums, F.sum("received"))
                iteration_caches.close()
            uniform_share = 1 - (total or 0) / node_count
    score = F.zeroifnull("received") + uniform_share
    return nodes.join(received, "node", "left").select("node", score.alias("score"))


def _repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(get_shuffle_partitions(rows), *keys).sortWithinPartitions(
        *keys
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _sum_contributions(
    adjacency: DataFrame, damped_score: Column, overflow: DataFrame | None
) -> DataFrame:
    """Split each node's ``damped_score`` evenly over its outgoing edges and sum per target.

    Targets for salt 0 are in ``adjacency``. Targets for all other salts are in ``overflow``.
    """
    shares = adjacency.select(
        *_SALTED_NODE_KEY, (damped_score / F.col("degree")).alias("share"), "targets"
    )
    if overflow is not None:
        shares = shares.unionByName(
            shares.where("lane > 0").drop("targets").join(overflow, [*_SALTED_NODE_KEY])
        )
    contributions = shares.select(F.explode("targets").alias("node"), "share")
    return contributions.groupBy("node").agg(F.sum("share").alias("received"))


def _nullify_missing_parents(tree: DataFrame) -> DataFrame:
    """Set ``parent`` to null where it does not reference a node in ``tree``."""
    known_nodes = tree.select(
        F.col("node").alias("parent"), F.col("node").alias("known")
    )
    return lookup(tree, known_nodes, ["parent"], "left").select(
        "node", F.col("known").alias("parent")
    )


def compute_depths(tree: DataFrame) -> DataFrame:
    """Count the ancestors of each ``node`` via ``parent``. Depth is null in or below a cycle.

    Uses pointer jumping, doubling the distance covered in each iteration. While any unresolved node
    can reach a root, each iteration resolves at least one, so no progress means only cycles remain.
    """
    initial = _nullify_missing_parents(tree).withColumn(
        "depth", F.isnotnull("parent").cast("long")
    )
    state, unresolved_count = materialize_with_metric(initial, F.count("parent"))
    previous_count = None
    while unresolved_count not in (0, previous_count):
        parent_state = state.toDF("parent", "next_parent", "next_depth")
        next_state = lookup(state, parent_state, ["parent"], "left").select(
            "node",
            F.col("next_parent").alias("parent"),
            (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
        )
        previous_count = unresolved_count
        state, unresolved_count = materialize_with_metric(next_state, F.count("parent"))
    return state.select(
        "node", F.when(F.isnull("parent"), F.col("depth")).alias("depth")
    )


def compute_ancestor_chains(tree: DataFrame) -> DataFrame:
    """Return the distinct ``ancestors`` of each ``node``, nearest first, excluding the node itself.

    Each iteration extends a chain by the chain of its last member, which doubles its length.
    """
    total_length = F.sum(F.size("chain"))
    initial = _nullify_missing_parents(tree).select(
        "node",
        F.array_distinct(F.array_compact(F.array("node", "parent"))).alias("chain"),
    )
    chains, length = materialize_with_metric(initial, total_length)
    previous_length = 0
    while length != previous_length:
        with_last = chains.withColumn("last", F.element_at("chain", -1))
        extended = lookup(with_last, chains.toDF("last", "further"), ["last"]).select(
            "node", F.array_union("chain", "further").alias("chain")
        )
        previous_length = length
        chains, length = materialize_with_metric(extended, total_length)
    return chains.select(
        "node", F.array_remove("chain", F.col("node")).alias("ancestors")
    )
