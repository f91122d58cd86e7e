"""Partition sets by the top levels of a prefix tree when even their rarest tokens are frequent.

In templated text every token occurs in a fixed fraction of the corpus, so one shared token is not
selective. Similar sets also share the *path* of their first two, three or more common tokens. A
node that is too large for one task is therefore split by the next token until its sets fit. A set
follows only the branches where its remaining tokens can still reach the similarity threshold.

Tokens that occur in exactly the same sets, such as the shingles around one field value, form a
single edge, a *bundle*. Skipping a bundle skips all of its tokens, which limits the paths per set.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.scratch import materialize, materialize_with_metric

# Sets that are still in an oversized node after this many splits are left to the caller.
_MAX_DEPTH = 12


class TrieRoutes(NamedTuple):
    """Any two similar sets in ``routed`` with different labels share a ``path`` in ``seats``."""

    routed: DataFrame
    seats: DataFrame


def route(
    sets: DataFrame, tokens: DataFrame, threshold: Fraction, capacity: int
) -> TrieRoutes:
    """Assign ``sets`` to trie nodes whose total ``weight`` is at most ``capacity``.

    Each set has a ``set_id``, ``size``, ``weight``, ``label``, ``smallest`` (minimum size of a
    match) and ``budget`` (maximum node assignments). ``tokens`` holds the ``tokens`` of each
    ``set_id``. Sets over budget are not routed, and the caller must find their matches another way.
    """
    edges = materialize(_build_token_bundles(tokens.join(sets, "set_id", "left_semi")))
    root_columns = {
        "path": F.lit(0).cast("long"),
        "overlap": F.lit(0),
        "ahead": F.col("size"),
    }
    frontier = sets.withColumns(root_columns)
    assigned = []
    abandoned = []
    for _ in range(_MAX_DEPTH):
        branches = materialize(_extend_paths(frontier, edges, threshold))
        abandoned.append(branches.where("NOT affordable").select("set_id"))
        with_stats, oversized_count = materialize_with_metric(
            _with_node_stats(branches.where("affordable"), capacity),
            F.count_if("crowded"),
        )
        assigned.append(
            with_stats.where("NOT crowded").select("set_id", "path", "budget")
        )
        frontier = with_stats.where("crowded").drop("crowded", "affordable")
        if not oversized_count:
            break
    assignments = union_by_name(assigned)
    over_budget = (
        assignments.groupBy("set_id", "budget").count().where("count > budget")
    )
    unrouted = union_by_name(
        [*abandoned, frontier.select("set_id"), over_budget.select("set_id")]
    )
    routed = materialize(sets.select("set_id").join(unrouted, "set_id", "left_anti"))
    return TrieRoutes(routed, assignments.drop("budget").join(routed, "set_id"))


def _build_token_bundles(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``bundle``, with its token count and suffix length.

    ``width`` counts the bundle's tokens and ``rest`` those from its start onwards. Rare bundles come
    first. Every set ends in an empty sentinel bundle that groups sets sharing only their path.
    """
    set_tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    bundles = (
        set_tokens.groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("set_id")).alias("bundle"),
        )
        .groupBy("holders", "bundle")
        .agg(F.min("token").alias("token"), F.count("*").alias("width"))
    )
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("bundle")
    )
    edges = lookup(set_tokens, materialize(bundles), ["token"]).select(
        "set_id", "bundle", "width", F.sum("width").over(suffix_window).alias("rest")
    )
    return edges.union(sets.selectExpr("set_id", "0L", "0L", "0L"))


def _extend_paths(
    frontier: DataFrame, edges: DataFrame, threshold: Fraction
) -> DataFrame:
    """Extend each path by every bundle that could be the next one shared with a similar set.

    A set with more branches than its budget keeps a single row, with ``affordable`` set to false.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap = F.col("overlap") + F.col("rest")
    size = F.col("size")
    set_window = Window.partitionBy("set_id")
    return (
        frontier.join(edges, "set_id")
        .where("rest <= ahead")
        .where(max_overlap * denominator >= size * numerator)
        .where(
            max_overlap * (numerator + denominator)
            >= (size + F.col("smallest")) * numerator
        )
        .withColumns(
            {
                "path": F.xxhash64("path", "bundle"),
                "overlap": F.col("overlap") + F.col("width"),
                "ahead": F.col("rest") - F.col("width"),
            }
        )
        .withColumn("affordable", F.count("*").over(set_window) <= F.col("budget"))
        .withColumn("turn", F.row_number().over(set_window.orderBy("path")))
        .where("affordable OR turn = 1")
        .drop("bundle", "width", "rest", "smallest", "turn")
    )


def _with_node_stats(branches: DataFrame, capacity: int) -> DataFrame:
    """Keep branches whose node has multiple labels, and add its ``smallest`` and ``crowded``."""
    node_stats = (
        branches.groupBy("path")
        .agg(
            F.min("size").alias("smallest"),
            (F.sum("weight") > capacity).alias("crowded"),
            (F.min("label") < F.max("label")).alias("contested"),
        )
        .where("contested")
        .drop("contested")
    )
    return lookup(branches, node_stats, ["path"])
