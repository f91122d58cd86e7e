"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles are sorted by global frequency, rarest first, and identical sets are deduplicated.
2. Similar sets must share a token early in that order, in their *prefix*. Each set is grouped under
   its *anchor*, the lowest-id set it shares a prefix token with. Each anchor's group is
   partitioned into *tiles* of bounded size.
3. Each tile indexes its sets in a trie and traverses it to find similar sets.
4. Each set then probes the other tiles in which it shares a prefix token. When only connected
   components are needed, it skips tiles whose sets it is already connected to, so a near-duplicate
   cluster of any size costs one traversal per tile.
5. Sets that would still probe many tiles, such as templated texts, are instead compared at the
   nodes of longer trie paths (``trie_routes``), if that requires less replication.

No task holds more than two tiles' worth of sets, pairs are never materialized, and no candidate is
dropped. Shingles are compared by 56-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.documents import filter_by_keys
from tillmark.llm.ragged import RaggedArray
from tillmark.llm.set_trie import SetTrie
from tillmark.llm.shingle_order import order_shingles_by_frequency
from tillmark.llm.tasks import shuffles_released
from tillmark.llm.trie_routes import route
from tillmark.operators.graph import connected_components
from tillmark.operators.skew import lookup
from tillmark.scratch import materialize, materialize_with_metric

# Added to each set's token count to get its weight, which bounds the number of sets per tile.
_SET_OVERHEAD = 256
# Try longer-path routing once the sets sharing a token would each probe this many tiles.
_FREQUENT_PROBE_THRESHOLD = 4


@dataclass(frozen=True)
class JoinSettings:
    """Join options. ``lane_bytes`` and ``tile_tokens`` limit task size and never affect results."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    lane_bytes: int = 1 << 21
    tile_tokens: int = 1 << 18

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"not a possible join: {self}")


def _find_similar_sets(
    seats: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    stored, probing = (seats[role].to_numpy() for role in ("stored", "probing"))
    tokens = RaggedArray.of_lists(seats["tokens"])
    sizes = seats["size"].to_numpy()
    trie = SetTrie(tokens, sizes, np.flatnonzero(stored))
    return trie.similar(np.flatnonzero(~stored), threshold, among_stored=probing.all())


def _find_local_components(seats: pa.Table, threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest set id it is connected to within this comparison group."""
    labels = seats["set_id"].to_numpy().copy()
    for leaf, probes in _find_similar_sets(seats, threshold):
        matched_labels = labels[np.append(probes, leaf)]
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def _count_linked_rows(seats: pa.Table, threshold: Fraction) -> np.ndarray:
    """For each set, count the rows whose sets it links to within this comparison group."""
    row_counts = seats["copies"].to_numpy()
    link_counts = np.zeros(seats.num_rows, np.int64)
    for leaf, probes in _find_similar_sets(seats, threshold):
        link_counts[leaf] += row_counts[probes].sum()
        link_counts[probes] += row_counts[leaf]
    return link_counts


def _assign_to_tiles(
    sets: DataFrame, salt: Column, stored: bool, probing: bool
) -> DataFrame:
    """Assign sets to a comparison group of their ``tile``, as build side, probe side or both."""
    roles = F.lit(stored).alias("stored"), F.lit(probing).alias("probing")
    return sets.select("tile", salt.alias("shift"), "set_id", *roles)


def _find_frequent_probe_sets(ranked: DataFrame) -> DataFrame:
    """Return sets worth routing, with the probes per set of their costliest token as ``budget``."""
    token_stats = ranked.groupBy("token").agg(
        (F.count("rank") / F.count("*") * F.count_distinct("tile")).alias("visits"),
        F.min("size").alias("smallest"),
    )
    return (
        lookup(ranked, token_stats, ["token"])
        .groupBy("set_id", "size", "weight", "label")
        .agg(F.max("visits").alias("budget"), F.min("smallest").alias("smallest"))
        .where(F.col("budget") >= _FREQUENT_PROBE_THRESHOLD)
    )


def _exclude_routed_sets(ranked: DataFrame, routed: DataFrame) -> DataFrame:
    """Null the rank of routed sets for tokens where they outnumber the most common label."""
    flagged = ranked.join(routed.withColumn("routed", F.lit(True)), "set_id", "left")
    token_stats = flagged.groupBy("token").agg(
        (F.count("routed") > F.count_if(F.isnull("rank"))).alias("mostly_routed")
    )
    rank = F.when(~F.col("mostly_routed"), F.col("rank")).when(
        F.isnull("routed"), F.col("label")
    )
    return (
        lookup(flagged, token_stats, ["token"])
        .withColumn("rank", rank)
        .select(*ranked.columns)
    )


class JaccardJoin:
    """Links the rows of ``docs`` by Jaccard similarity.

    Each row is represented by its distinct word shingles, with A to Z lowercased. A text shorter
    than a shingle forms a single shingle. Two rows are linked when their Jaccard similarity is at
    least ``threshold``. Rows with no words never link; duplicates of any other row always do.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._settings = settings
        with shuffles_released(docs.sparkSession):
            self._rows = materialize(
                order_shingles_by_frequency(
                    docs,
                    settings.shingle_words,
                    settings.threshold,
                    settings.lane_bytes,
                )
            )
            self._sets = materialize(self._distinct_sets())
            self._prefixes = materialize(self._shared_prefixes())
            self._homes = materialize(self._dealt_into_tiles())

    def _distinct_sets(self) -> DataFrame:
        return (
            self._rows.dropna(subset="tokens")
            .groupBy("fingerprint", "size")
            .agg(
                F.first("tokens").alias("tokens"),
                F.min("key").alias("first_key"),
                F.count("*").alias("copies"),
            )
            .withColumn("weight", F.size("tokens") + _SET_OVERHEAD)
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    def _shared_prefixes(self) -> DataFrame:
        """Return each prefix ``token`` that could be the first a set shares with a similar set.

        The tokens remaining from that position bound the possible overlap. ``reach`` is the size
        of the largest candidate set that could still meet the threshold.
        """
        numerator, denominator = self._settings.threshold.as_integer_ratio()
        min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
        max_match_size = F.expr(
            f"(length - at) * {numerator + denominator} div {numerator} - size"
        )
        prefixes = self._sets.selectExpr(
            "set_id",
            "size",
            f"bigint(weight - {_SET_OVERHEAD}) AS length",
            f"posexplode(slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))) AS (at, token)",
        ).select("token", "set_id", "size", max_match_size.alias("reach"))
        shared_tokens = (
            prefixes.groupBy("token")
            .agg(
                F.min("set_id").alias("anchor"),
                F.min("size").alias("smallest"),
                F.count("*").alias("sets"),
            )
            .where("sets > 1")
            .drop("sets")
        )
        return (
            lookup(prefixes, shared_tokens, ["token"])
            .where("reach >= smallest")
            .drop("smallest")
        )

    def _parts(self, sets: DataFrame, group_col: str) -> DataFrame:
        """Return the number of tile-sized partitions (``parts``) needed per ``group_col`` value."""
        n_partitions = F.ceil(F.sum("weight") / self._settings.tile_tokens)
        return sets.groupBy(group_col).agg(n_partitions.alias("parts"))

    def _dealt_into_tiles(self) -> DataFrame:
        anchored = (
            self._prefixes.groupBy("set_id")
            .agg(F.min("anchor").alias("anchor"))
            .join(self._sets.select("set_id", "weight"), "set_id")
        )
        tile = F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), "parts"))
        return lookup(anchored, self._parts(anchored, "anchor"), ["anchor"]).select(
            "set_id", "anchor", "weight", tile.alias("tile")
        )

    def _visits(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set to probe the other tiles where a set of lower ``rank`` shares its token.

        ``prefixes`` must include each set's ``tile`` and ``weight``, and a ``rank``. A null rank
        sorts lowest and never probes. Tiles with many probes are salted on the ``shift`` column.
        """
        target_tiles = prefixes.groupBy("token", F.col("tile").alias("host")).agg(
            F.min(F.struct("rank"))["rank"].alias("lowest"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
        probes = materialize(
            lookup(prefixes.dropna(subset="rank"), target_tiles, ["token"])
            .where("host != tile AND (lowest IS NULL OR lowest < rank)")
            .where("smallest <= reach AND size <= furthest")
            .select("set_id", "weight", F.col("host").alias("tile"))
            .distinct()
        )
        salt_counts = self._parts(probes, "tile")
        salt = F.pmod(F.xxhash64("set_id", "tile"), "parts")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        probe_side = _assign_to_tiles(
            lookup(probes, salt_counts, ["tile"]), salt, stored=False, probing=True
        )
        build_side = self._homes.join(salt_counts, "tile")
        return probe_side.union(
            _assign_to_tiles(build_side, all_salts, stored=True, probing=False)
        )

    def _further_seats(self, ranked: DataFrame) -> DataFrame:
        """Return assignments that compare all similar sets with different labels at least once."""
        hot_sets, hot_set_count = materialize_with_metric(
            _find_frequent_probe_sets(ranked), F.count("*")
        )
        if not hot_set_count:
            return self._visits(ranked)
        routed, assignments = route(
            hot_sets, self._sets, self._settings.threshold, self._settings.tile_tokens
        )
        path_tiles = assignments.withColumnRenamed("path", "tile")
        cross_tile = self._visits(materialize(_exclude_routed_sets(ranked, routed)))
        return _assign_to_tiles(path_tiles, F.lit(-1), stored=True, probing=True).union(
            cross_tile
        )

    def _meet(self, seats: DataFrame, outcome) -> DataFrame:
        """Apply ``outcome`` to each comparison group and return its result for each ``set_id``."""
        threshold = self._settings.threshold

        def compare_group(group):
            return pa.table(
                {"set_id": group["set_id"], "outcome": outcome(group, threshold)}
            )

        return (
            lookup(
                seats,
                self._sets.select("set_id", "size", "copies", "tokens"),
                ["set_id"],
            )
            .groupBy("tile", "shift")
            .applyInArrow(compare_group, "set_id long, outcome long")
        )

    def _spanning_links(self) -> DataFrame:
        """Return a few edges per set that yield the same components as the full link graph."""
        # Replicate the anchor to each of its tiles so a near-duplicate cluster gets a single label.
        anchors = self._homes.select("tile", F.col("anchor").alias("set_id")).subtract(
            self._homes.select("tile", "set_id")
        )
        local_assignments = _assign_to_tiles(
            self._homes, F.lit(0), stored=True, probing=True
        ).union(_assign_to_tiles(anchors, F.lit(0), stored=False, probing=True))
        local_edges = materialize(self._meet(local_assignments, _find_local_components))

        # Compare only across labels. Sets with a token's most common label do not probe for it.
        labels = local_edges.groupBy("set_id").agg(F.min("outcome").alias("label"))
        set_tiles = self._homes.drop("anchor").join(labels, "set_id")
        labelled = self._prefixes.drop("anchor").join(set_tiles, "set_id")
        multi_label_tokens = (
            labelled.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                F.max(F.struct("count", "label"))["label"].alias("commonest"),
                F.count("*").alias("labels"),
            )
            .where("labels > 1")
        )
        rank = F.nullif("label", "commonest")
        ranked = materialize(
            lookup(labelled, multi_label_tokens, ["token"]).withColumn("rank", rank)
        )
        cross_tile_edges = self._meet(
            self._further_seats(ranked), _find_local_components
        )
        return (
            local_edges.union(cross_tile_edges)
            .toDF("source", "target")
            .where("source != target")
        )

    def components(self) -> DataFrame:
        """Assign each row to a connected component of the link graph.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and
        ``key``. ``component_id`` is the smallest id in the component, with nulls last. ``kept``
        flags the row with that id, and ``key`` uniquely identifies each row.
        """
        with shuffles_released(self._rows.sparkSession):
            nodes = self._sets.selectExpr(
                "set_id AS node", "fingerprint", "first_key", "copies"
            )
            members = nodes.join(
                connected_components(nodes.select("node"), self._spanning_links()),
                "node",
            )
        component_stats = members.groupBy("component").agg(
            F.min("first_key").alias("leader"), F.sum("copies").alias("rows")
        )
        set_components = lookup(
            members.select("fingerprint", "component"), component_stats, ["component"]
        )
        canonical_key = F.coalesce("leader", "key")
        return lookup(
            self._rows.drop("tokens"), set_components, ["fingerprint"], "left"
        ).select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            F.coalesce("rows", F.lit(1)).alias("component_size"),
            (F.col("key") == canonical_key).alias("kept"),
            "key",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it links to.

        Unlike ``components``, this must compare every pair of tiles in a near-duplicate cluster.
        """
        set_tiles = self._homes.withColumn("rank", F.col("tile"))
        ranked = self._prefixes.drop("anchor").join(set_tiles, "set_id")
        local_assignments = _assign_to_tiles(
            self._homes, F.lit(-1), stored=True, probing=True
        )
        match_counts = (
            self._meet(
                local_assignments.union(self._visits(ranked)), _count_linked_rows
            )
            .groupBy("set_id")
            .agg(F.sum("outcome").alias("others"))
        )
        set_link_counts = self._sets.join(match_counts, "set_id", "left").select(
            "fingerprint",
            (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links"),
        )
        return lookup(
            self._rows.drop("tokens"), set_link_counts, ["fingerprint"], "left"
        ).select("key.doc_id", F.zeroifnull("n_links").alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """The row with the smallest id of each component; a repeated row stays once."""
    return filter_by_keys(docs, JaccardJoin(docs, settings).components().where("kept"))
