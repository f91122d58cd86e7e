"""Product metrics that do not depend on the customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import MONEY_TOTAL_TYPE
from tillmark.operators.cooccurrence import (
    collect_item_sets,
    assign_item_slots,
    count_item_pairs,
)
from tillmark.operators.sizing import (
    SINGLE_SORT_WEIGHT,
    repartition_by_keys,
    estimate_task_count,
)
from tillmark.operators.skew import lookup, top_n_per_group


def _get_product_groups(products: DataFrame) -> DataFrame:
    return products.select("sku_id", "group_id").dropna()


def get_group_names(products: DataFrame) -> DataFrame:
    """Return one name per group, using the lexicographically smallest if names conflict."""
    return products.groupBy("group_id").agg(F.min("group_name").alias("group_name"))


def join_product_groups(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the transaction, SKU and group IDs of each receipt line whose SKU has a group."""
    return lookup(
        lines.select("transaction_id", "sku_id"),
        _get_product_groups(products),
        ["sku_id"],
    )


def get_best_margin_skus(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return the price row with the highest unit margin for each store and group.

    Ties are broken by lowest SKU ID, then by lowest retail price.
    """
    unit_margin = F.col("sku_retail_price") - F.col("sku_purchase_price")
    sku_margins = lookup(
        prices.dropna(), _get_product_groups(products), ["sku_id"]
    ).select(
        "transaction_store_id",
        "group_id",
        "sku_id",
        unit_margin.cast(MONEY_TOTAL_TYPE).alias("margin"),
        "sku_retail_price",
    )
    order = [F.desc("margin"), "sku_id", "sku_retail_price"]
    return top_n_per_group(
        sku_margins, ["transaction_store_id", "group_id"], order, 1
    ).drop("place")


def _with_share(counts: DataFrame) -> DataFrame:
    share = F.col("sku_transactions") / F.col("group_transactions")
    return counts.withColumn("share", F.least(share, F.lit(1.0)))


def compute_sku_shares(
    lines: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """For each SKU sold, compute the share of its group's transactions that contain it."""
    matched_lines = lookup(
        join_product_groups(lines, products),
        transactions,
        ["transaction_id"],
        "left_semi",
    )
    return compute_shares_from_sold_lines(matched_lines)


def compute_shares_from_sold_lines(sold_lines: DataFrame) -> DataFrame:
    """Compute SKU shares from lines already joined to groups and filtered to known transactions.

    Only one SKU per transaction and group counts toward the group total, so a single aggregation
    yields both counts. Each collected set is bounded by the number of SKUs in one group.
    """
    keys = "transaction_id", "group_id"
    sku_counts = (
        repartition_by_keys(
            sold_lines.dropna(subset="group_id"),
            keys,
            estimate_task_count(sold_lines, SINGLE_SORT_WEIGHT),
        )
        .groupBy(*keys)
        .agg(F.collect_set("sku_id").alias("skus"))
        .select("group_id", F.posexplode("skus").alias("place", "sku_id"))
        .groupBy("sku_id", "group_id")
        .agg(
            F.count("*").alias("sku_transactions"),
            F.count_if(F.col("place") == 0).alias("group_transactions"),
        )
    )
    group_total = F.sum("group_transactions").over(Window.partitionBy("group_id"))
    return _with_share(sku_counts.withColumn("group_transactions", group_total))


def approximate_sku_shares(
    lines: DataFrame, transactions: DataFrame, products: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate SKU shares with HyperLogLog sketches to avoid the deduplication shuffle.

    A sketch has ``2 ** precision`` buckets; the default gives about 0.8% relative error. A group's
    sketch is the union of its SKU sketches.
    """
    sketches = (
        lookup(
            join_product_groups(lines, products),
            transactions,
            ["transaction_id"],
            "left_semi",
        )
        .groupBy("sku_id", "group_id")
        .agg(F.hll_sketch_agg("transaction_id", precision).alias("sketch"))
    )
    group_sketch = F.hll_union_agg("sketch").over(Window.partitionBy("group_id"))
    return _with_share(
        sketches.select(
            "sku_id",
            "group_id",
            F.hll_sketch_estimate("sketch").alias("sku_transactions"),
            F.hll_sketch_estimate(group_sketch).alias("group_transactions"),
        )
    )


def compute_association_rules(
    lines: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute support, confidence and lift for each ordered pair of groups bought together."""
    slots = assign_item_slots(products, "group_id")
    item_sets = collect_item_sets(
        join_product_groups(lines, products), "transaction_id", slots
    )
    baskets = item_sets.join(transactions, "transaction_id", "left_semi")
    confidence = F.col("together") / F.col("owners")
    return count_item_pairs(baskets, slots).select(
        "group_id",
        F.col("other").alias("other_group_id"),
        F.col("together").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence * F.col("all_owners") / F.col("other_owners")).alias("lift"),
    )
