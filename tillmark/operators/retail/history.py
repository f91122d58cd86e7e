"""Purchase history: cost and revenue per purchase and product group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.exact import (
    COST_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    margin,
    to_wide_integer,
)
from tillmark.operators.retail.customers import is_purchased_as_of, segment_numbers
from tillmark.operators.sizing import repartition_if_large, partitioned_lookup
from tillmark.operators.skew import lookup

HISTORY_KEY = ("transaction_id", "group_id")
PRICE_KEY = ("transaction_store_id", "sku_id")

_PURCHASE_COLUMNS = ("customer_id", "transaction_id", "transaction_datetime")
_SUM_COLUMNS = ("group_cost", "group_summ", "group_summ_paid")


def enrich_receipt_lines(
    purchases: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    is_bucketed: bool = False,
    num_tasks: int = 0,
) -> DataFrame:
    """Inner join receipt lines to their purchase and their product's group.

    ``is_bucketed`` means that lines and purchases are co-bucketed, so the lines need no shuffle.
    Otherwise the join is partitioned across ``num_tasks`` tasks, if given.
    """
    product_groups = products.select("sku_id", "group_id")
    if is_bucketed:
        return lookup(
            lines.join(purchases, "transaction_id"), product_groups, ["sku_id"]
        )
    return partitioned_lookup(
        lookup(lines, product_groups, ["sku_id"]),
        purchases,
        ["transaction_id"],
        num_tasks,
    )


def line_sales(
    enriched_lines: DataFrame,
    prices: DataFrame,
    num_tasks: int = 0,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """Compute the sales amounts of each line from ``enrich_receipt_lines``.

    A line counts once for each price that its store lists for the product. Prices are
    pre-aggregated per store and SKU, so duplicates scale a line's amounts without join fan-out.
    A line without a price is not ``priced``, and contributes only to ``discounted_lines``.

    ``num_tasks`` sets the parallelism of the price join, and ``purchases`` is used to detect skewed
    stores. Both affect load balancing only, never the result.
    """
    store_prices = (
        repartition_if_large(prices, PRICE_KEY, num_tasks)
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("price_rows"),
            # In millionths: multiplying decimals this wide keeps only six places, and quantity has six.
            to_wide_integer(F.sum("sku_purchase_price") * 1_000_000).alias("unit_cost"),
        )
    )
    return (
        partitioned_lookup(
            enriched_lines,
            store_prices,
            PRICE_KEY,
            num_tasks,
            "left",
            (purchases or enriched_lines, "transaction_id"),
        )
        .withColumn("priced", F.isnotnull("price_rows"))
        .withColumn("discounted", F.expr("priced AND sku_discount > 0"))
        .selectExpr(
            *_PURCHASE_COLUMNS,
            "group_id",
            "CAST(sku_amount * unit_cost AS decimal(30,6)) * 0.000001 AS group_cost",
            "sku_summ * price_rows AS group_summ",
            "sku_summ_paid * price_rows AS group_summ_paid",
            "if(discounted, try_divide(sku_discount, sku_summ), NULL) AS min_discount",
            "if(sku_discount > 0, 1, 0) AS discounted_lines",
            "discounted",
            "priced",
        )
    )


def aggregate_group_sales(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``line_sales`` to one row per purchase and product group, with the same columns.

    ``extra_keys`` are additional grouping columns that are constant within a purchase.
    """
    return lines.groupBy(*_PURCHASE_COLUMNS, "group_id", *extra_keys).agg(
        F.sum("group_cost").cast(COST_TOTAL_TYPE).alias("group_cost"),
        F.sum("group_summ").cast(MONEY_TOTAL_TYPE).alias("group_summ"),
        F.sum("group_summ_paid").cast(MONEY_TOTAL_TYPE).alias("group_summ_paid"),
        F.min("min_discount").alias("min_discount"),
        F.sum("discounted_lines").alias("discounted_lines"),
        F.bool_or("discounted").alias("discounted"),
        F.bool_or("priced").alias("priced"),
    )


def is_in_history(as_of: datetime) -> Column:
    """Return whether a line-level or group-level sales row belongs to the purchase history."""
    return F.col("priced") & is_purchased_as_of(as_of)


def purchase_history(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return cost, gross value and amount paid per purchase and group, up to the analysis date."""
    return sales.where(is_in_history(as_of)).select(
        *_PURCHASE_COLUMNS, "group_id", *_SUM_COLUMNS
    )


def detect_history_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` rows that are new (``inserted``) or have changed sums (``updated``)."""
    join_condition = [
        F.col(f"fresh.{name}").eqNullSafe(F.col(f"stored.{name}"))
        for name in HISTORY_KEY
    ]
    stored_sums = stored.select(*HISTORY_KEY, F.struct(*_SUM_COLUMNS).alias("sums"))
    action = F.when(F.isnull("sums"), "inserted").otherwise("updated")
    return (
        incoming.alias("fresh")
        .join(stored_sums.alias("stored"), join_condition, "left")
        .where(~F.struct(*_SUM_COLUMNS).eqNullSafe(F.col("sums")))
        .select("fresh.*", action.alias("action"))
    )


def compute_margin_by_segment(
    history: DataFrame, segmented_customers: DataFrame
) -> DataFrame:
    """Aggregate customers, purchases, revenue and margin per customer segment and product group."""
    per_customer = (
        history.dropna(subset="group_id")
        .groupBy("customer_id", "group_id")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("group_summ_paid").alias("paid"),
            F.sum("group_cost").alias("cost"),
        )
    )
    return (
        per_customer.join(segment_numbers(segmented_customers), "customer_id")
        .groupBy("customer_segment", "group_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("purchases").alias("purchase_count"),
            F.sum("paid").cast(MONEY_TOTAL_TYPE).alias("paid_summ"),
            margin(F.sum("paid"), F.sum("cost")).alias("margin"),
        )
    )
