"""Friendships and recommendations between peers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.graph import symmetrize_edges, connected_components, page_rank
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.reading import explode_by_reading
from tillmark.schemas import FRIEND, RECOMMENDATION
from tillmark.scratch import materialize
from tillmark.session import map_concurrently


def _select_edges(links: DataFrame, kind: str) -> DataFrame:
    edges = links.where(F.col("kind") == kind)
    return edges.select(
        F.col("peer1").alias("source"), F.col("peer2").alias("target")
    ).dropna()


def _select_nodes(peers: DataFrame) -> DataFrame:
    return peers.select(F.col("nickname").alias("node"))


def count_friends(links: DataFrame) -> DataFrame:
    """Count each peer's outgoing friend rows and distinct friends (either direction, except self)."""
    edges = _select_edges(links, FRIEND).selectExpr(
        "stack(2, source, target, 1, target, source, 0) AS (peer, friend, named_first)"
    )
    return (
        edges.groupBy("peer", "friend")
        .agg(F.sum("named_first").alias("named_first"))
        .groupBy("peer")
        .agg(
            F.sum("named_first").alias("friend_rows"),
            F.count_if(F.col("peer") != F.col("friend")).alias("friends_count"),
        )
    )


def count_friends_per_reading(peers: DataFrame, links: DataFrame) -> DataFrame:
    """Count every peer's friends by outgoing rows (``CODE``) and by undirected edges (``SPEC``)."""
    return (
        peers.select(F.col("nickname").alias("peer"))
        .join(count_friends(links), "peer", "left")
        .fillna(0)
        .select(
            "peer",
            explode_by_reading(
                {"friends_count": F.col("friend_rows")},
                {"friends_count": F.col("friends_count")},
            ),
        )
    )


def most_friends(peers: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` peers by friend count for each reading, breaking ties by nickname."""
    friend_counts = count_friends_per_reading(peers, links)
    top_peers = top_n_per_group(
        friend_counts, ["reading"], [F.desc("friends_count"), "peer"], count
    )
    return top_peers.select("reading", "place", "peer", "friends_count")


def find_recommended_reviewers(links: DataFrame, lazily: bool = False) -> DataFrame:
    """Find the reviewers each peer's friends recommend most, including ties and excluding the peer.

    Joining all of a hub's friends to all of its recommendations would be quadratic. Instead, the
    hubs among a peer's friends are grouped into a *panel*, whose votes are aggregated once and
    shared by all peers with that panel. Panel votes are joined only to candidates recommended by
    the peer's non-hub friends. Any other candidate can rank first only as the panel's top
    candidate, so those rows are generated only when they do rank first.

    If ``lazily`` is set, intermediate results are not materialized, and reused ones appear in the
    query plan more than once.
    """
    vote_counts = (
        _select_edges(links, RECOMMENDATION)
        .groupBy(F.col("source").alias("friend"), F.col("target").alias("candidate"))
        .agg(F.count("*").alias("votes"))
    )
    friend_edges = (
        symmetrize_edges(_select_edges(links, FRIEND)).toDF("peer", "friend").distinct()
    )
    maybe_materialize = (lambda df: df) if lazily else materialize
    votes, friendships = map_concurrently(
        links.sparkSession, maybe_materialize, [vote_counts, friend_edges]
    )
    hubs = _find_hubs(
        friendships, votes, links.where(F.col("kind").isin(FRIEND, RECOMMENDATION))
    )
    panels = maybe_materialize(
        lookup(friendships, hubs, ["friend"], "left_semi")
        .groupBy("peer")
        .agg(F.sort_array(F.collect_list("friend")).alias("members"))
        .withColumn("panel", F.unhex(F.md5(F.to_json("members"))))
    )
    panel_members = (
        panels.drop("peer")
        .distinct()
        .select("panel", F.explode("members").alias("friend"))
    )
    panel_votes = maybe_materialize(
        lookup(votes, panel_members, ["friend"])
        .groupBy("panel", "candidate")
        .agg(_total_votes())
    )

    non_hub_edges = lookup(
        friendships, panel_members.select("friend").distinct(), ["friend"], "left_anti"
    )
    non_hub_votes = (
        lookup(
            lookup(non_hub_edges, panels.drop("members"), ["peer"], "left"),
            votes,
            ["friend"],
        )
        .where("candidate != peer")
        .groupBy("peer", "panel", "candidate")
        .agg(_total_votes())
    )
    hub_votes = panel_votes.withColumnRenamed("votes", "extra")
    candidates = (
        lookup(non_hub_votes, hub_votes, ["panel", "candidate"], "left").selectExpr(
            "peer", "panel", "candidate", "votes + coalesce(extra, 0) AS votes"
        )
        # A row with a null candidate is a placeholder for all of the panel's top candidates.
        .unionByName(_compute_max_votes(panels, panel_votes), allowMissingColumns=True)
    )
    top_candidates = maybe_materialize(
        top_n_per_group(candidates, ["peer"], [F.desc("votes")], 1, F.rank)
    )
    top_panel_candidates = lookup(
        top_candidates.where("candidate IS NULL").drop("candidate"),
        panel_votes,
        ["panel", "votes"],
    )
    return (
        top_candidates.unionByName(top_panel_candidates)
        .where("candidate != peer")
        .select("peer", F.col("candidate").alias("recommended_peer"), "votes")
    )


def _total_votes() -> Column:
    return F.sum("votes").alias("votes")


def _find_hubs(friendships: DataFrame, votes: DataFrame, links: DataFrame) -> DataFrame:
    """Find each ``friend`` whose friend count times candidate count exceeds the total link count.

    The number of hubs is at most on the order of the square root of the link count.
    """
    candidate_counts = votes.groupBy("friend").agg(F.count("*").alias("listed"))
    link_count = links.agg(F.count("*")).scalar()
    degrees = friendships.groupBy("friend").count().join(candidate_counts, "friend")
    return degrees.where(F.col("count") > link_count / F.col("listed")).select("friend")


def _compute_max_votes(panels: DataFrame, panel_votes: DataFrame) -> DataFrame:
    """Return the maximum ``votes`` each peer's panel gives to any candidate other than that peer."""
    top_votes = (
        top_n_per_group(panel_votes, ["panel"], [F.desc("votes"), "candidate"], 2)
        .groupBy("panel")
        .agg(
            F.min_by("candidate", "place").alias("favourite"),
            F.max("votes").alias("first_votes"),
            F.max(F.when(F.col("place") == 2, F.col("votes"))).alias("second_votes"),
        )
    )
    return (
        lookup(panels, top_votes, ["panel"])
        .selectExpr(
            "peer", "panel", "if(peer = favourite, second_votes, first_votes) AS votes"
        )
        .dropna()
    )


def friend_circles(peers: DataFrame, links: DataFrame) -> DataFrame:
    """Return each peer's connected component in the friend graph, labeled by its lowest nickname."""
    return connected_components(
        _select_nodes(peers), _select_edges(links, FRIEND)
    ).withColumnsRenamed({"node": "peer", "component": "circle", "size": "circle_size"})


def reviewer_influence(
    peers: DataFrame, links: DataFrame, iterations: int
) -> DataFrame:
    """Compute PageRank over recommendations, so those from highly ranked peers carry more weight."""
    scores = page_rank(
        _select_nodes(peers), _select_edges(links, RECOMMENDATION), iterations
    )
    return scores.withColumnRenamed("node", "peer")
