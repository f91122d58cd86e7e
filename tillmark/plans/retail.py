"""Retail jobs: the four views, personalized offers and campaign planning.

When ``as_of`` is None, a job uses the analysis date stored in the warehouse.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.operators.retail import customers, offers
from tillmark.operators.retail.groups import ALL_HISTORY, MarginMethod
from tillmark.operators.retail.offers import (
    Campaign,
    CheckTarget,
    CrossSellLimits,
    RewardLimits,
)
from tillmark.operators.retail.settlement import settlement
from tillmark.plans.analysis import RetailAnalysis
from tillmark.reading import Reading
from tillmark.schemas import RETAIL_TABLES
from tillmark.scratch import in_own_scope, materialize
from tillmark.session import map_concurrently
from tillmark.sources.tables import Change, Replace
from tillmark.sources.warehouse import Warehouse

HISTORY_TABLE = "purchase_history"
OFFER_BOOK = "offer_book"
SETTLEMENT = "offer_settlement"
SCENARIOS = "offer_scenarios"


@dataclass(frozen=True)
class OfferSettings:
    """Parameters for the three offer kinds. Each component validates its values on construction.

    Only visit frequency offers require a ``campaign``.
    """

    campaign: Campaign | None = None
    target: CheckTarget = CheckTarget()
    reward: RewardLimits = RewardLimits()
    cross_sell: CrossSellLimits = CrossSellLimits()

    def table_for(self, kind: str) -> str:
        """Return the table name for ``kind``; raise ``ValueError`` if unknown or not configured."""
        if kind not in OFFER_KINDS:
            raise ValueError(
                f"unknown offer {kind!r}; expected one of {', '.join(OFFER_KINDS)}"
            )
        if kind == "visit_frequency" and self.campaign is None:
            raise ValueError("offers for more visits need a campaign")
        method = "_by_period" if self.target.method == "period" else "_last_n"
        return f"offer_{kind}{method if kind == 'average_check' else ''}"


VIEWS: dict[str, Callable[[RetailAnalysis, MarginMethod], DataFrame]] = {
    "customers_view": lambda analysis, _: analysis.profiles,
    HISTORY_TABLE: lambda analysis, _: analysis.purchase_history(),
    "periods_view": lambda analysis, _: analysis.periods(),
    "groups_view": RetailAnalysis.groups,
}
OFFER_KINDS: dict[str, Callable[[RetailAnalysis, OfferSettings], DataFrame]] = {
    "average_check": lambda analysis, settings: analysis.average_check_offers(
        settings.target, settings.reward
    ),
    "visit_frequency": lambda analysis, settings: analysis.visit_offers(
        settings.campaign, settings.reward
    ),
    "cross_sell": lambda analysis, settings: analysis.cross_sell_offers(
        settings.cross_sell
    ),
}


def _build_shared_analysis(
    warehouse: Warehouse, as_of: datetime | None, reading: Reading, *first_steps: str
) -> RetailAnalysis:
    """Build an analysis and compute its two independent chains of shared steps concurrently."""
    warehouse.pin(RETAIL_TABLES)
    analysis = RetailAnalysis(warehouse, as_of, reading, shared=True)
    analysis.compute("busy", *first_steps)
    analysis.compute("profiles", "facts")
    return analysis


def with_refresh_metadata(change: Change, as_of: datetime) -> Change:
    """Tag ``change`` with its analysis date and fully processed inputs, for later refreshes."""
    return replace(change, follows=[*RETAIL_TABLES, "segments"], note=as_of.isoformat())


def _commit(
    warehouse: Warehouse, changes: Mapping[str, Change], as_of: datetime
) -> None:
    overrides = (
        {HISTORY_TABLE: with_refresh_metadata(changes[HISTORY_TABLE], as_of)}
        if HISTORY_TABLE in changes
        else {}
    )
    warehouse.commit({**changes, **overrides})


@in_own_scope
def publish_views(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    names: Sequence[str] = tuple(VIEWS),
    reading: Reading = Reading.CODE,
    margin: MarginMethod = ALL_HISTORY,
) -> None:
    """Overwrite the named views in a single commit, from one snapshot of the inputs."""
    if not names or not set(names) <= set(VIEWS):
        raise ValueError(f"expected some of {', '.join(VIEWS)}, not {names}")
    analysis_factory = _build_shared_analysis if len(names) > 1 else RetailAnalysis
    analysis = analysis_factory(warehouse, as_of, reading)
    views = {name: Replace(VIEWS[name](analysis, margin)) for name in names}
    _commit(warehouse, views, analysis.as_of)


@in_own_scope
def publish_offers(
    warehouse: Warehouse,
    as_of: datetime | None,
    kind: str,
    settings: OfferSettings,
    reading: Reading = Reading.CODE,
) -> DataFrame:
    """Publish and return the table for one offer kind."""
    table = settings.table_for(kind)
    analysis = RetailAnalysis(warehouse, as_of, reading)
    return warehouse.publish(table, OFFER_KINDS[kind](analysis, settings))


@in_own_scope
def run_offers(
    warehouse: Warehouse,
    as_of: datetime | None,
    settings: OfferSettings,
    reading: Reading = Reading.CODE,
    margin: MarginMethod = ALL_HISTORY,
) -> DataFrame:
    """Publish the four views, the three offer tables and the combined offer book; return the book.

    All outputs are computed from one snapshot of the inputs and overwritten in a single commit.
    """
    tables = {kind: settings.table_for(kind) for kind in OFFER_KINDS}
    analysis = _build_shared_analysis(warehouse, as_of, reading, "sold_to_anyone")

    def build_offers(kind: str) -> tuple[str, DataFrame]:
        return kind, materialize(OFFER_KINDS[kind](analysis, settings))

    offers_by_kind = dict(map_concurrently(warehouse.spark, build_offers, OFFER_KINDS))
    outputs = {name: build_view(analysis, margin) for name, build_view in VIEWS.items()}
    outputs |= {tables[kind]: df for kind, df in offers_by_kind.items()}
    outputs[OFFER_BOOK] = offers.combine_offers(offers_by_kind, analysis.profiles)
    _commit(
        warehouse, {name: Replace(df) for name, df in outputs.items()}, analysis.as_of
    )
    return warehouse[OFFER_BOOK]


@in_own_scope
def settle_offers(
    warehouse: Warehouse, book: DataFrame, campaign: Campaign
) -> DataFrame:
    """Publish and return the reward earned on each offer in ``book`` during the campaign."""
    purchases = customers.join_card_holders(
        warehouse["cards"], warehouse["card_transactions"]
    )
    lines = warehouse["receipt_lines"]
    products = warehouse["product_grid"]
    return warehouse.publish(
        SETTLEMENT, settlement(book, purchases, lines, products, campaign)
    )


@in_own_scope
def plan_campaign(
    warehouse: Warehouse,
    scenarios: DataFrame,
    baseline: RewardLimits = RewardLimits(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish a comparison of each row of reward limits in ``scenarios`` against ``baseline``."""
    warehouse.pin(RETAIL_TABLES)
    comparison_df = RetailAnalysis(warehouse, as_of).scenarios(scenarios, baseline)
    return warehouse.publish(SCENARIOS, comparison_df)
