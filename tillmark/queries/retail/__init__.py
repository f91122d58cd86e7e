"""Retail views, offers and models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.retail import (
    baskets,
    customers,
    groups,
    history,
    learning,
    offers,
    products,
)
from tillmark.operators.retail.facts import PAIR_KEY
from tillmark.plans.analysis import RetailAnalysis
from tillmark.plans.retail import (
    plan_campaign,
    publish_offers,
    publish_views,
    run_offers,
    settle_offers,
)
from tillmark.queries.standard import (
    ANALYSIS_DATE,
    CHURN_FORECAST_TIME,
    MARGIN,
    OFFERS,
    PERIOD_TARGET,
    PREVIOUS_ANALYSIS_DATE,
    SCENARIO_LIMITS,
    create_sandbox_warehouse,
)
from tillmark.reading import Reading
from tillmark.scratch import materialize
from tillmark.session import map_concurrently
from tillmark.sources.warehouse import Warehouse


def _create_retail_analysis(
    spark: SparkSession, data_dir: str, reading: Reading = Reading.CODE
) -> RetailAnalysis:
    return RetailAnalysis(Warehouse(spark, data_dir), ANALYSIS_DATE, reading)


def _publish_and_read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    publish_views(warehouse, ANALYSIS_DATE, [name], margin=MARGIN)
    return warehouse[name]


def _load_receipt_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return [
        warehouse["receipt_lines"],
        warehouse["card_transactions"],
        warehouse["product_grid"],
    ]


def _targets(
    spark: SparkSession, data_dir: str, target: offers.CheckTarget
) -> DataFrame:
    def compute_targets(reading: Reading, name: str) -> DataFrame:
        totals = _create_retail_analysis(spark, data_dir, reading).target_totals(target)
        return totals.select("customer_id", target.required().value().alias(name))

    return compute_targets(Reading.CODE, "required_check_measure").join(
        compute_targets(Reading.SPEC, "required_check_measure_spec"),
        "customer_id",
        "left",
    )


def customers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every customer's spend, visit frequency, churn, segment and primary store."""
    return _publish_and_read_view(spark, data_dir, "customers_view")


def customer_primary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most visited store, its share of visits, and their primary store."""
    return _create_retail_analysis(spark, data_dir).store_activity.select(
        "customer_id", "top_store", "top_store_share", "customer_primary_store"
    )


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by spend and frequency, using approximate quantiles to avoid a sort."""
    return customers.approximate_segments(
        materialize(_create_retail_analysis(spark, data_dir).activity)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments since the previous analysis."""
    warehouse = Warehouse(spark, data_dir)
    previous_segments, current_segments = map_concurrently(
        spark,
        lambda as_of: RetailAnalysis(warehouse, as_of).segments,
        [PREVIOUS_ANALYSIS_DATE, ANALYSIS_DATE],
    )
    return customers.count_segment_transitions(previous_segments, current_segments)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost, gross value and amount paid of each product group in each purchase."""
    return _publish_and_read_view(spark, data_dir, "purchase_history")


def segment_group_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, revenue and margin by customer segment and product group."""
    analysis = _create_retail_analysis(spark, data_dir)
    return history.compute_margin_by_segment(
        analysis.purchase_history(), analysis.segments
    )


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups each customer has purchased, with a distinct product count for each."""
    lines, transactions, catalogue = _load_receipt_tables(spark, data_dir)
    purchases = customers.join_card_holders(
        Warehouse(spark, data_dir)["cards"], transactions
    )
    return groups.get_purchased_groups(
        purchases, products.join_product_groups(lines, catalogue)
    )


def periods_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's purchase period and frequency for groups they had a discount on."""
    return _publish_and_read_view(spark, data_dir, "periods_view")


def periods_view_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase period and frequency per customer and group, even if never discounted."""
    return _create_retail_analysis(spark, data_dir, Reading.SPEC).periods()


def groups_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish affinity, churn, stability, discounts and margin per customer and group."""
    return _publish_and_read_view(spark, data_dir, "groups_view")


def groups_view_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the groups view under SPEC rules: all groups, with transaction-level shares."""
    return _create_retail_analysis(spark, data_dir, Reading.SPEC).groups(MARGIN)


def group_margin_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin per customer and group over the 200 days up to the analysis date."""
    lines = _create_retail_analysis(spark, data_dir).line_sales()
    return groups.compute_margin_in_period(lines, ANALYSIS_DATE, MARGIN.days)


def group_margin_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group margins over each customer's last 100 history rows and 100 transactions."""
    sales = RetailAnalysis(Warehouse(spark, data_dir), ANALYSIS_DATE, shared=True).sales
    margins = groups.compute_margin_in_last_purchases(
        sales, ANALYSIS_DATE, MARGIN.purchases
    )
    pairs = groups.periods(sales, ANALYSIS_DATE).select(*PAIR_KEY)
    return pairs.join(margins, list(PAIR_KEY), "left")


def basket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups missing from each basket that the customer was buying at the time."""
    analysis = RetailAnalysis(Warehouse(spark, data_dir), ANALYSIS_DATE, shared=True)
    analysis.compute("timelines")
    return analysis.basket_gaps()


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket transactions and receipt lines on the join key, then aggregate by store and day."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    table_names = ["card_transactions", "receipt_lines"]
    warehouse.put_in_buckets(table_names)
    return baskets.compute_daily_store_sales(*(warehouse[name] for name in table_names))


def best_margin_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU with the highest unit margin in each store and group."""
    warehouse = Warehouse(spark, data_dir)
    return products.get_best_margin_skus(
        warehouse["store_prices"], warehouse["product_grid"]
    )


def sku_share_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of a group's transactions that contain each of its SKUs."""
    return products.compute_sku_shares(*_load_receipt_tables(spark, data_dir))


def approx_sku_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's share of its group's transactions using sketches."""
    return products.approximate_sku_shares(*_load_receipt_tables(spark, data_dir))


def group_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules between product groups, with confidence and lift."""
    return products.compute_association_rules(*_load_receipt_tables(spark, data_dir))


def target_check_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's target spend from their period average, under both rule sets."""
    return _targets(spark, data_dir, PERIOD_TARGET)


def target_check_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's target spend from their last 100 purchases, under both rule sets."""
    return _targets(spark, data_dir, OFFERS.target)


def reward_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's groups by affinity, with the mean margin per purchase."""
    return offers.reward_candidates(_create_retail_analysis(spark, data_dir).facts)


def reward_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer's reward: the profitable group that needs the smallest discount."""
    return _create_retail_analysis(spark, data_dir).rewards(OFFERS.reward)


def reward_group_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer's SPEC reward: the highest-affinity group whose margin covers it."""
    return _create_retail_analysis(spark, data_dir, Reading.SPEC).rewards(OFFERS.reward)


def cross_sell_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five groups by affinity within the churn and stability limits."""
    return (
        _create_retail_analysis(spark, data_dir)
        .cross_sell_groups(OFFERS.cross_sell)
        .drop("min_discount")
    )


def offer_average_check_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offers to spend 15% more than the customer's average over a period."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    settings = replace(OFFERS, target=PERIOD_TARGET)
    return publish_offers(warehouse, ANALYSIS_DATE, "average_check", settings)


def offer_average_check_by_period_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build offers to spend above the period average, using SPEC rules for target and reward."""
    analysis = _create_retail_analysis(spark, data_dir, Reading.SPEC)
    return analysis.average_check_offers(PERIOD_TARGET, OFFERS.reward)


def offer_average_check_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offers to spend 15% more than the average of the customer's last 100 purchases."""
    return publish_offers(
        create_sandbox_warehouse(spark, data_dir),
        ANALYSIS_DATE,
        "average_check",
        OFFERS,
    )


def offer_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offers to visit once more than usual during a 30-day campaign."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return publish_offers(warehouse, ANALYSIS_DATE, "visit_frequency", OFFERS)


def offer_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offers for the highest-margin SKU in each customer's highest-affinity groups."""
    return publish_offers(
        create_sandbox_warehouse(spark, data_dir), ANALYSIS_DATE, "cross_sell", OFFERS
    )


def retail_offer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four views and all offers together, and return the combined offers."""
    return run_offers(create_sandbox_warehouse(spark, data_dir), ANALYSIS_DATE, OFFERS)


def retail_offer_run_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and offers under SPEC rules, and return the combined offers."""
    return run_offers(
        create_sandbox_warehouse(spark, data_dir), ANALYSIS_DATE, OFFERS, Reading.SPEC
    )


def offer_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reach, discount depth and cost of rewards for 60 combinations of limits."""
    scenarios = spark.range(1).drop("id")
    for name, values in SCENARIO_LIMITS.items():
        scenarios = scenarios.withColumn(name, F.explode(F.lit(values)))
    return plan_campaign(
        create_sandbox_warehouse(spark, data_dir),
        scenarios,
        OFFERS.reward,
        ANALYSIS_DATE,
    )


def offer_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each offer's qualifying purchase during the campaign, and its reward."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return settle_offers(
        warehouse, run_offers(warehouse, ANALYSIS_DATE, OFFERS), OFFERS.campaign
    )


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted 90-day churn probability and the actual outcome."""
    warehouse = Warehouse(spark, data_dir)
    cards = warehouse["cards"]
    transactions = warehouse["card_transactions"]
    return learning.forecast_churn(cards, transactions, CHURN_FORECAST_TIME)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by spend, frequency and inactivity."""
    activity = materialize(_create_retail_analysis(spark, data_dir).activity)
    return learning.cluster_customers(activity, ANALYSIS_DATE)


def next_group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new groups per customer, trained on purchases up to the previous analysis."""
    lines, transactions, catalogue = _load_receipt_tables(spark, data_dir)
    cards = Warehouse(spark, data_dir)["cards"]
    return learning.recommend_next_groups(
        cards, transactions, lines, catalogue, PREVIOUS_ANALYSIS_DATE
    )
