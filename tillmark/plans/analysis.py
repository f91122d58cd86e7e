"""Compose the retail operators to build views and offers from warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.fields import AMOUNT
from tillmark.operators.retail import (
    baskets,
    customers,
    groups,
    history,
    offers,
    products,
)
from tillmark.operators.retail.facts import (
    AMOUNTS,
    GROSS_AMOUNTS,
    NET_AMOUNTS,
    PAIR_KEY,
    HotCustomers,
    compute_facts_from_slices,
    compute_group_facts,
    partition_sales_by_slice,
)
from tillmark.operators.retail.groups import ALL_HISTORY, MarginMethod
from tillmark.operators.retail.offers import (
    Campaign,
    CheckTarget,
    CrossSellLimits,
    RewardLimits,
)
from tillmark.operators.retail.scenarios import compare_scenarios
from tillmark.operators.sizing import SINGLE_SORT_WEIGHT, estimate_task_count
from tillmark.reading import Reading
from tillmark.scratch import materialize, materialize_with_metric
from tillmark.session import map_concurrently, run_concurrently
from tillmark.sources.warehouse import Warehouse


def read_analysis_date(warehouse: Warehouse) -> datetime | None:
    """Return the latest date in the ``analysis_date`` table, if any."""
    dates_df = warehouse.get("analysis_date")
    return dates_df and dates_df.agg(F.max("analysis_date")).first()[0]


def analysis_date(warehouse: Warehouse, as_of: datetime | None = None) -> datetime:
    """Return ``as_of``, falling back to the stored analysis date."""
    as_of = as_of or read_analysis_date(warehouse)
    if as_of is None:
        raise ValueError(
            "give an analysis date, or load one into the table analysis_date"
        )
    return as_of


class RetailAnalysis:
    """Build views and offers from a snapshot of the retail tables, for one date and ``Reading``.

    ``as_of`` and ``segment_numbers`` default to the values stored in the warehouse. The built-in
    segment numbers are used only if the ``segments`` table does not exist.

    Set ``shared`` when computing several results. Common intermediate steps, especially the scan
    of the receipt lines, are then computed once and materialized in the checkpoint directory.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: datetime | None = None,
        reading: Reading = Reading.CODE,
        shared: bool = False,
        segment_numbers: customers.SegmentNumbers | None = None,
    ):
        self.as_of = analysis_date(warehouse, as_of)
        self.reading = Reading(reading)
        self.cards = warehouse["cards"]
        self.transactions = warehouse["card_transactions"]
        self._warehouse = warehouse
        self._shared = shared
        self._given_numbers = segment_numbers

    def _kept(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._shared else df

    def compute(self, *steps: str) -> None:
        """Eagerly run the named steps concurrently. They must not depend on each other."""
        map_concurrently(self._warehouse.spark, lambda step: getattr(self, step), steps)

    @property
    def _products(self) -> DataFrame:
        return self._warehouse["product_grid"]

    @cached_property
    def segment_numbers(self) -> customers.SegmentNumbers:
        if self._given_numbers is not None:
            return self._given_numbers
        segments_df = self._warehouse.get("segments")
        return (
            customers.SEGMENT_NUMBERS
            if segments_df is None
            else customers.load_segment_numbers(segments_df)
        )

    @cached_property
    def _analysed(self) -> DataFrame:
        return self.transactions.where(customers.is_purchased_as_of(self.as_of))

    @cached_property
    def visits(self) -> tuple[DataFrame, int]:
        """The result of ``aggregate_visits``, materialized for reuse, and the purchase count."""
        totals_df = customers.aggregate_visits(
            self.cards, self.transactions, self.as_of
        )
        return materialize_with_metric(
            totals_df, F.zeroifnull(F.sum("transaction_count"))
        )

    @property
    def analysed_visits(self) -> DataFrame:
        """Purchase totals per customer and store, up to the analysis date."""
        return self.visits[0].where("analysed")

    @cached_property
    def busy(self) -> HotCustomers:
        """High-volume customers whose timelines are sliced to mitigate skew."""
        visits_df, purchase_count = self.visits
        activity_df = customers.roll_up_visits(visits_df)
        num_tasks = estimate_task_count(self.transactions) + estimate_task_count(
            self._warehouse["receipt_lines"]
        )
        return HotCustomers.find(
            activity_df, purchase_count, self.cards, self._analysed, num_tasks
        )

    def _with_stores(self, visits_df: DataFrame) -> DataFrame:
        return customers.compute_activity_with_stores(
            visits_df, self.cards, self._analysed
        )

    @cached_property
    def store_activity(self) -> DataFrame:
        """Each customer's purchase totals up to the analysis date, with store information."""
        if self._shared:
            return materialize(self._with_stores(self.analysed_visits))
        return self._with_stores(
            customers.aggregate_visits(self.cards, self._analysed, self.as_of)
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Each customer's purchase totals up to the analysis date."""
        if self._shared:
            return self.store_activity
        return customers.aggregate_customer_activity(self.cards, self._analysed)

    @cached_property
    def _join_tasks(self) -> int:
        tables = self.transactions, self._warehouse["receipt_lines"]
        return sum(estimate_task_count(table, SINGLE_SORT_WEIGHT) for table in tables)

    def _sold(self, how: str) -> DataFrame:
        num_tasks = self._join_tasks
        lines_df = self._warehouse["receipt_lines"]
        purchases_df = customers.join_card_holders(
            self.cards, self.transactions, num_tasks, how
        )
        is_cobucketed = self._warehouse.in_matching_buckets(
            "card_transactions", "receipt_lines"
        )
        return history.enrich_receipt_lines(
            purchases_df, lines_df, self._products, is_cobucketed, num_tasks
        )

    def _priced(self, lines_df: DataFrame) -> DataFrame:
        prices_df = self._warehouse["store_prices"]
        num_tasks = self._join_tasks + estimate_task_count(
            prices_df, SINGLE_SORT_WEIGHT
        )
        return history.line_sales(lines_df, prices_df, num_tasks, self.transactions)

    def line_sales(self) -> DataFrame:
        """Return all customers' priced receipt lines, reusing ``sold_to_anyone`` if cached."""
        if "sold_to_anyone" in vars(self):
            lines_df = self.sold_to_anyone.dropna(subset="customer_id")
        else:
            lines_df = self._sold("inner")
        return self._priced(lines_df)

    def _sold_to_anyone(self, *null_cols: str) -> DataFrame:
        lines_df = self._sold("left")
        null_exprs = dict.fromkeys(null_cols, F.lit(None).cast(AMOUNT.sql_type))
        pruned_df = lines_df.drop("customer_card_id", "transaction_summ", *null_exprs)
        return materialize(pruned_df).withColumns(null_exprs)

    @cached_property
    def sold_to_anyone(self) -> DataFrame:
        """Receipt lines joined to their purchases, including those without a card holder."""
        return self._sold_to_anyone()

    @cached_property
    def timelines(self) -> DataFrame:
        """Sales partitioned by customer timeline slice."""
        return partition_sales_by_slice(self.line_sales(), self.as_of, self.busy)

    @cached_property
    def sales(self) -> DataFrame:
        """One row per purchase and product group, reusing ``timelines`` if cached."""
        if "timelines" in vars(self):
            return self.timelines.drop(*self.busy.piece[1:])
        return self._kept(history.aggregate_group_sales(self.line_sales()))

    def _new_facts(
        self, amounts: Sequence[str], lines_df: DataFrame | None = None
    ) -> DataFrame:
        if self._shared and ("timelines" in vars(self) or "sales" not in vars(self)):
            return compute_facts_from_slices(
                self.timelines, self.as_of, self.reading, self.busy, amounts
            )
        sales_df = self.sales if self._shared else lines_df or self.line_sales()
        return compute_group_facts(
            sales_df, self.as_of, self.reading, self.busy, amounts, not self._shared
        )

    def _facts_with(self, amounts: Sequence[str]) -> DataFrame:
        return self.facts if self._shared else self._new_facts(amounts)

    @cached_property
    def facts(self) -> DataFrame:
        """Exact totals per customer and product group."""
        return self._kept(self._new_facts(AMOUNTS))

    @cached_property
    def profiles(self) -> DataFrame:
        """The customers view: spend, frequency, churn, segment and primary store."""
        activity_df = (
            self.store_activity if self._shared else materialize(self.store_activity)
        )
        return customers.build_customer_profiles(
            activity_df, self.as_of, self.segment_numbers
        )

    @cached_property
    def segments(self) -> DataFrame:
        """Customers with their segments. Skips the primary store computation unless ``shared``."""
        if self._shared:
            return self.profiles
        activity_df = materialize(self.activity)
        return customers.with_segments(activity_df, self.as_of, self.segment_numbers)

    def purchase_history(self) -> DataFrame:
        """Return the history view: cost, gross value and amount paid per purchase and group."""
        return history.purchase_history(self.sales, self.as_of)

    def periods(self) -> DataFrame:
        """Return the periods view: when and how often each customer bought each group."""
        if self._shared and "facts" in vars(self):
            return groups.compute_periods_from_facts(self.facts)
        return groups.periods(self.sales, self.as_of, self.reading)

    def groups(self, margin_method: MarginMethod = ALL_HISTORY) -> DataFrame:
        """Return the groups view, with margins computed using ``margin_method``."""
        groups_df = groups.groups_view(self.facts, self.reading)
        if margin_method.name == "period":
            margins_df = groups.compute_margin_in_period(
                self.sales, self.as_of, margin_method.days, self.reading
            )
        elif margin_method.name == "transaction":
            margin_col = (
                "group_margin" if self.reading == Reading.CODE else "group_margin_spec"
            )
            variants_df = groups.compute_margin_in_last_purchases(
                self.sales, self.as_of, margin_method.purchases
            )
            margins_df = variants_df.select(
                *PAIR_KEY, F.col(margin_col).alias("group_margin")
            )
        else:
            return groups_df
        return groups_df.drop("group_margin").join(margins_df, list(PAIR_KEY), "left")

    def rewards(self, limits: RewardLimits) -> DataFrame:
        """Return the reward product group and discount for each customer."""
        return offers.rewards(
            self._facts_with(NET_AMOUNTS), self._products, limits, self.reading
        )

    def scenarios(self, scenarios_df: DataFrame, baseline: RewardLimits) -> DataFrame:
        """Return the reach, discount depth and cost of the ``CODE`` rewards for each scenario."""
        return compare_scenarios(
            self._new_facts(NET_AMOUNTS + GROSS_AMOUNTS), scenarios_df, baseline
        )

    def basket_gaps(self) -> DataFrame:
        """Return the groups missing from each purchase that its customer was buying at the time."""
        return baskets.basket_gaps(self.purchase_history(), self._new_facts(amounts=()))

    def target_totals(self, target: CheckTarget) -> DataFrame:
        """Return per-customer totals of the purchases included in the target's average."""
        return offers.target_totals(
            self.cards, self.transactions, target, self.as_of, self.reading
        )

    def average_check_offers(
        self, target: CheckTarget, limits: RewardLimits
    ) -> DataFrame:
        """Build offers that reward a purchase above the customer's average."""
        return offers.average_check_offers(
            self.target_totals(target), self.rewards(limits), target
        )

    def visit_offers(self, campaign: Campaign, limits: RewardLimits) -> DataFrame:
        """Build offers that reward increased visit frequency during a campaign."""
        activity_df = customers.roll_up_visits(self.analysed_visits)
        return offers.build_visit_frequency_offers(
            activity_df, self.rewards(limits), campaign
        )

    def cross_sell_groups(
        self, limits: CrossSellLimits, facts_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each customer's highest-affinity groups among those purchased regularly."""
        activity_df = (
            self.store_activity
            if self._shared
            else self._with_stores(self.analysed_visits)
        )
        return offers.cross_sell_groups(
            facts_df or self._facts_with(amounts=()), activity_df, limits
        )

    def cross_sell_offers(self, limits: CrossSellLimits) -> DataFrame:
        """Build discount offers for the highest-margin product in each cross-sell group.

        Lines are joined to purchases once and reused for both customer facts and product shares.
        """
        prices_df = self._warehouse["store_prices"]
        if self._shared:
            lines_df = self.sold_to_anyone
            facts_df = self.facts
        else:
            lines_df, _ = run_concurrently(
                self._warehouse.spark,
                lambda: self._sold_to_anyone("sku_amount", "sku_summ_paid"),
                lambda: self.busy,
            )
            customer_lines_df = self._priced(lines_df.dropna(subset="customer_id"))
            facts_df = self._new_facts((), customer_lines_df)
        shares_df = products.compute_shares_from_sold_lines(lines_df)
        best_skus_df = products.get_best_margin_skus(prices_df, self._products)
        top_groups_df = self.cross_sell_groups(limits, facts_df)
        return offers.cross_sell_offers(
            top_groups_df, best_skus_df, shares_df, self._products, limits
        )
