"""Denormalize tables imported from a transactional database into the analytical tables."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import AUTOTEST, FRIEND, P2P, POINTS, RECOMMENDATION, TABLES, XP
from tillmark.sources.tables import Append, Change, Replace
from tillmark.sources.warehouse import Warehouse


def _union_with_interleaved_ids(
    dfs_by_label: Mapping[str, DataFrame], label_col: str, id_col: str
) -> DataFrame:
    """Union tables with independent ids, assigning unique ids that preserve each table's order."""
    labelled_dfs = (
        df.withColumns(
            {label_col: F.lit(label), id_col: F.col("id") * len(dfs_by_label) + offset}
        )
        for offset, (label, df) in enumerate(dfs_by_label.items())
    )
    return union_by_name(labelled_dfs, fill_missing=True)


def _build_cards(holders: DataFrame, people: DataFrame) -> DataFrame:
    return lookup(holders, people, ["customer_id"], "left")


def _products(skus: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup(skus, groups, ["group_id"], "left")


def _events(reviews: DataFrame, autotests: DataFrame, claims: DataFrame) -> DataFrame:
    logs = {P2P: reviews, AUTOTEST: autotests, XP: claims}
    return _union_with_interleaved_ids(logs, "stage", "event_id").withColumnRenamed(
        "secs", "event_secs"
    )


def _build_links(
    friends: DataFrame, recommendations: DataFrame, transfers: DataFrame
) -> DataFrame:
    relations = {FRIEND: friends, RECOMMENDATION: recommendations, POINTS: transfers}
    return _union_with_interleaved_ids(relations, "kind", "link_id")


_TABLE_BUILDERS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "cards": (_build_cards, ("card_holders", "people")),
    "product_grid": (_products, ("skus", "sku_groups")),
    "check_events": (_events, ("review_log", "autotest_log", "xp_log")),
    "peer_links": (_build_links, ("friends", "recommendations", "transfers")),
}


def consolidate(
    warehouse: Warehouse,
    table_names: Iterable[str] = tuple(_TABLE_BUILDERS),
    keep_stored: bool = False,
) -> list[str]:
    """Rebuild each named table that has at least one source table loaded; return their names.

    By default this is a full overwrite from the normalized sources, so rows written any other way
    are dropped. With ``keep_stored``, existing rows are kept and only new keys are appended.
    """

    def build_change(name: str) -> Change:
        (builder, sources), schema = _TABLE_BUILDERS[name], TABLES[name]
        df = builder(*map(warehouse.or_empty, sources)).select(*schema.fields)
        if keep_stored:
            return Append(df.join(warehouse.or_empty(name), schema.key, "left_anti"))
        return Replace(df)

    targets = [
        name
        for name in table_names
        if any(source in warehouse for source in _TABLE_BUILDERS[name][1])
    ]
    warehouse.commit({name: build_change(name) for name in targets})
    return targets
