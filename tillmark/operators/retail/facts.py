"""Exact aggregates per customer and product group, from which every index and offer is derived.

Two of them need a customer's purchases in time order: how much the customer bought between a
group's first and last purchase, and the gaps between the group's purchases. A typical customer's
timeline is sorted by one task. The timeline of a hot customer, such as the holder of the default
card used for walk-in shoppers, is split into time slices to avoid skew. These share a single
shuffle with all other customers, and their partial aggregates are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmark.functions.exact import margin, integer_divide
from tillmark.functions.literals import array_literal
from tillmark.functions.times import MICROS_PER_DAY, to_epoch_micros, timestamp
from tillmark.operators.retail.customers import join_card_holders, is_purchased_as_of
from tillmark.operators.retail.history import aggregate_group_sales, is_in_history
from tillmark.operators.sizing import (
    SINGLE_SORT_WEIGHT,
    repartition_by_keys,
    partitioned_lookup,
    get_min_task_count,
    estimate_task_count,
)
from tillmark.operators.skew import (
    even_cuts,
    get_skew_threshold,
    find_hot_keys,
    get_shuffle_partitions,
    with_bucket_index,
)
from tillmark.reading import Reading
from tillmark.scratch import materialize
from tillmark.sources.clustered import materialize_bucketed

PAIR_KEY = ("customer_id", "group_id")
# Day number for purchases with a null date; no timestamp maps to it.
_NULL_DAY_SENTINEL = -(2**31)
_DAY_PARTITION_KEY = ("customer_id", "day", "salt")
# Slices are hashed to tasks already full of regular timelines, and collisions grow with the task
# count. So hot timelines are split for this multiple of the number of tasks they would fill.
_SALTS_PER_SLICE = 4

# Paid minus cost over the rows where both are non-null, and the count of those rows.
NET_AMOUNTS = ("net", "net_rows")
# The compared amounts cover the purchases included in the average discount.
AMOUNTS = ("paid", "cost", "compared_paid", "compared_gross", *NET_AMOUNTS)
# The gross value and its non-null row count; computed only on request.
GROSS_AMOUNTS = ("gross", "gross_rows")

# The function that merges each column's partial aggregates across parts of a timeline.
_MERGE_FUNCTIONS = {
    # The group's purchase count, and its contribution to the customer's total purchase volume.
    "purchases": "sum",
    "weight": "sum",
    # First and last purchase time in microseconds, and the customer's cumulative weight at each.
    "first_at": "min",
    "last_at": "max",
    "weight_before": "min",
    "weight_through": "max",
    # Discounts: the count, whether any is in the history, and the minimum as a fraction.
    "discounts": "sum",
    "discounted": "bool_or",
    "min_discount": "min",
    **dict.fromkeys(AMOUNTS + GROSS_AMOUNTS, "sum"),
}


@dataclass(frozen=True)
class HotCustomers:
    """Customers with too many purchases for one task, and the boundaries of their time slices."""

    ids: Sequence[int]
    cuts: Sequence[int]

    @property
    def piece(self) -> list[str]:
        """The key columns of a timeline partition, which is sorted by a single task."""
        return ["customer_id", "slice", "salt"] if self.ids else ["customer_id"]

    @classmethod
    def find(
        cls,
        activity: DataFrame,
        purchase_count: int,
        cards: DataFrame,
        transactions: DataFrame,
        num_tasks: int = 0,
    ) -> HotCustomers:
        """Detect hot customers from their purchase counts, without reading any receipt lines.

        ``num_tasks`` is the number of tasks that will process all customers' timelines.
        """
        hot_counts = find_hot_keys(
            activity, "customer_id", "transaction_count", purchase_count, num_tasks
        )
        if not hot_counts:
            return cls([], [])
        hot_cards = cards.where(F.col("customer_id").isin(*hot_counts))
        hot_purchases = join_card_holders(
            hot_cards,
            transactions,
            estimate_task_count(transactions, SINGLE_SORT_WEIGHT),
        )
        purchase_time = to_epoch_micros(F.col("transaction_datetime"))
        hot_total = sum(hot_counts.values())
        hot_tasks = min(
            num_tasks, _SALTS_PER_SLICE * num_tasks * hot_total // purchase_count
        )
        return cls(
            sorted(hot_counts),
            even_cuts(hot_purchases, purchase_time, hot_total, hot_tasks),
        )


def filter_reported_pairs(pairs: DataFrame, reading: Reading) -> DataFrame:
    """Under ``CODE``, exclude the groups that a customer never bought at a discount."""
    return (pairs.where("discounted") if reading == Reading.CODE else pairs).drop(
        "discounted"
    )


def compute_group_facts(
    sales: DataFrame,
    as_of: datetime,
    reading: Reading,
    hot_customers: HotCustomers,
    amount_columns: Sequence[str] = AMOUNTS,
    per_line: bool = False,
) -> DataFrame:
    """Aggregate sales per customer and group. ``hot_customers`` only affects load balancing.

    Besides the aggregates listed above, ``span`` is the time from the first purchase to the last
    and ``idle`` from the last to the analysis date. ``long_gaps`` and ``long_gap_time`` are the
    count and sum of the gaps between purchases that exceed the mean interval. Monetary sums are
    the most expensive to carry, so only those in ``amount_columns`` are computed.

    ``sales`` is the output of ``aggregate_group_sales``, or of ``line_sales`` if ``per_line`` is
    set. Lines are aggregated after the shuffle that the timelines already require.
    """
    timed_sales = _with_purchase_time(sales, as_of, reading)
    partition_keys = hot_customers.piece
    partitioned = repartition_by_keys(
        (
            _with_time_slice(timed_sales, hot_customers)
            if hot_customers.ids
            else timed_sales
        ),
        partition_keys,
        estimate_task_count(sales),
    )
    if per_line:
        partitioned = aggregate_group_sales(partitioned, "at", *partition_keys[1:])
    return _aggregate_facts(partitioned, as_of, reading, hot_customers, amount_columns)


def partition_sales_by_slice(
    lines: DataFrame, as_of: datetime, hot_customers: HotCustomers
) -> DataFrame:
    """Aggregate and bucket ``line_sales`` so ``compute_facts_from_slices`` need not shuffle it."""
    if hot_customers.ids:
        purchase_time = F.when(
            is_purchased_as_of(as_of), to_epoch_micros(F.col("transaction_datetime"))
        )
        lines = _with_time_slice(lines.withColumn("at", purchase_time), hot_customers)
    max_buckets = int(
        lines.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    num_buckets = min(
        max(estimate_task_count(lines), get_min_task_count(lines)), max_buckets
    )
    sales = aggregate_group_sales(
        lines.repartition(num_buckets, *hot_customers.piece), *hot_customers.piece[1:]
    )
    return materialize_bucketed(
        sales, hot_customers.piece, num_buckets, ["transaction_datetime"]
    )


def compute_facts_from_slices(
    sales: DataFrame,
    as_of: datetime,
    reading: Reading,
    hot_customers: HotCustomers,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Compute group facts from the output of ``partition_sales_by_slice``.

    ``as_of`` and ``hot_customers`` must match those used to partition the sales.
    """
    return _aggregate_facts(
        _with_purchase_time(sales, as_of, reading),
        as_of,
        reading,
        hot_customers,
        amount_columns,
    )


def _aggregate_facts(
    timed_sales: DataFrame,
    as_of: datetime,
    reading: Reading,
    hot_customers: HotCustomers,
    amount_columns: Sequence[str],
) -> DataFrame:
    partition_keys = hot_customers.piece
    unused_columns = {*AMOUNTS, *GROSS_AMOUNTS}.difference(amount_columns)
    timeline = _build_timeline(timed_sales, partition_keys, reading).drop(
        *unused_columns
    )
    aggregates = [*_merge_aggregates(timeline), *_long_gap_aggregates("1")]
    if hot_customers.ids:
        inner_gap = F.expr("if(slice IS NULL, NULL, gap) AS inner_gap")
        partials = materialize(
            timeline.groupBy(*partition_keys, "group_id", inner_gap).agg(*aggregates)
        )
        merged = _merge_slices(partials.where("slice IS NOT NULL"))
        pairs = partials.where("slice IS NULL").select(*merged.columns).union(merged)
    else:
        pairs = timeline.groupBy(*PAIR_KEY).agg(*aggregates)
    return _finalize_facts(pairs, as_of, reading)


def partition_sales_by_day(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Partition ``line_sales`` by customer and day and aggregate to group sales in one shuffle.

    The timeline of a customer whose ``activity`` fits in one task is treated as a single day.
    """
    num_tasks = estimate_task_count(lines)
    total_transactions = activity.agg(F.sum("transaction_count")).scalar()
    is_hot = F.col("transaction_count") > total_transactions * get_skew_threshold(
        lines, num_tasks
    )
    hot_customers = activity.where(is_hot).select(
        "customer_id", F.lit(True).alias("busy")
    )
    flagged = with_day(lines).join(F.broadcast(hot_customers), "customer_id", "left")
    keyed_lines = flagged.withColumn("day", F.expr("if(busy, day, 0)"))
    return aggregate_group_sales(
        _repartition_by_day(keyed_lines, num_tasks), *_DAY_PARTITION_KEY[1:]
    )


def compute_group_facts_by_day(
    sales: DataFrame, as_of: datetime, reading: Reading = Reading.CODE
) -> DataFrame:
    """Compute group facts from ``partition_sales_by_day`` as one lazy plan, with no eager jobs.

    A second shuffle merges the daily totals. The rows per customer in a task are then bounded by
    the number of days and groups.
    """
    return compute_facts_from_days(
        _aggregate_day_totals(sales, as_of, reading),
        as_of,
        reading,
        estimate_task_count(sales),
    )


def with_day(sales: DataFrame) -> DataFrame:
    """Add each purchase's epoch ``day``, using a sentinel for null dates."""
    day = integer_divide(to_epoch_micros(F.col("transaction_datetime")), MICROS_PER_DAY)
    return sales.withColumn("day", F.coalesce(day, F.lit(_NULL_DAY_SENTINEL)))


def compute_day_totals(
    sales: DataFrame,
    as_of: datetime,
    reading: Reading = Reading.CODE,
    num_tasks: int = 0,
) -> DataFrame:
    """Aggregate per customer, ``day`` and group, collecting intraday gaps in ``inner_gaps``.

    A customer's daily totals are independent of other days, so they can be updated incrementally.
    """
    return _aggregate_day_totals(_repartition_by_day(sales, num_tasks), as_of, reading)


def _repartition_by_day(sales: DataFrame, num_tasks: int) -> DataFrame:
    salt = F.pmod(
        F.xxhash64("transaction_id"), max(num_tasks, get_shuffle_partitions(sales))
    )
    salted = sales.withColumn("salt", F.when(F.col("day") == _NULL_DAY_SENTINEL, salt))
    return repartition_by_keys(salted, _DAY_PARTITION_KEY, num_tasks)


def _aggregate_day_totals(
    sales: DataFrame, as_of: datetime, reading: Reading
) -> DataFrame:
    timeline = _build_timeline(
        _with_purchase_time(sales, as_of, reading), _DAY_PARTITION_KEY, reading
    ).drop(*GROSS_AMOUNTS)
    per_gap = timeline.groupBy(*_DAY_PARTITION_KEY, "group_id", "gap").agg(
        *_merge_aggregates(timeline)
    )
    gaps = F.expr(
        "collect_list(if(gap IS NULL, NULL, struct(gap, purchases))) AS inner_gaps"
    )
    return (
        per_gap.groupBy(*_DAY_PARTITION_KEY, "group_id")
        .agg(*_merge_aggregates(per_gap), gaps)
        .drop("salt")
    )


def compute_facts_from_days(
    day_totals: DataFrame,
    as_of: datetime,
    reading: Reading = Reading.CODE,
    num_tasks: int = 0,
) -> DataFrame:
    """Merge daily totals into group facts. ``day_totals`` must be complete for each customer."""
    day_totals = repartition_by_keys(day_totals, PAIR_KEY[:1], num_tasks)
    # Null the day of totals outside the history to exclude them from the timeline.
    day_totals = day_totals.withColumn(
        "day", F.when(F.isnotnull("first_at"), F.col("day"))
    )
    preceding_frame = Window.unboundedPreceding, -1
    customer_window, group_window = (
        Window.partitionBy(*keys).orderBy("day") for keys in (PAIR_KEY[:1], PAIR_KEY)
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_weight = F.zeroifnull(
        F.sum("weight").over(customer_window.rangeBetween(*preceding_frame))
    )
    previous_purchase_time = F.max("last_at").over(
        group_window.rangeBetween(*preceding_frame)
    )
    sequenced = day_totals.withColumns(
        {
            "weight_before": prior_weight + F.col("weight_before"),
            "weight_through": prior_weight + F.col("weight_through"),
            "gap": F.col("first_at") - previous_purchase_time,
            "usual_gap": _mean_gap(full_group_window),
        }
    )

    def sum_over_long_gaps(term: str) -> Column:
        gaps = "array_append(inner_gaps, struct(gap, 1L AS purchases))"
        merge_expr = f"(total, it) -> total + if(it.gap > usual_gap, {term}, 0)"
        return F.expr(f"sum(aggregate({gaps}, 0L, {merge_expr}))")

    pairs = sequenced.groupBy(*PAIR_KEY).agg(
        *_merge_aggregates(sequenced),
        sum_over_long_gaps("it.purchases").alias("long_gaps"),
        sum_over_long_gaps("it.purchases * it.gap").alias("long_gap_time"),
    )
    return _finalize_facts(pairs, as_of, reading)


def _with_purchase_time(
    sales: DataFrame, as_of: datetime, reading: Reading
) -> DataFrame:
    if reading == Reading.SPEC:
        sales = sales.where(is_in_history(as_of))
    purchase_time = F.when(
        is_in_history(as_of), to_epoch_micros(F.col("transaction_datetime"))
    )
    return sales.withColumn("at", purchase_time)


def _mean_gap(full_group_window: WindowSpec) -> Column:
    span = F.max("last_at").over(full_group_window) - F.min("first_at").over(
        full_group_window
    )
    return integer_divide(
        span + MICROS_PER_DAY, F.sum("purchases").over(full_group_window)
    )


def _finalize_facts(pairs: DataFrame, as_of: datetime, reading: Reading) -> DataFrame:
    return (
        filter_reported_pairs(pairs.dropna(subset="group_id"), reading)
        .withColumns(
            {
                "span": F.expr("last_at - first_at"),
                "idle": to_epoch_micros(timestamp(as_of)) - F.col("last_at"),
                "weight_in_span": F.expr("weight_through - weight_before"),
            }
        )
        .drop("weight", "weight_before", "weight_through")
    )


def _merge_aggregates(totals: DataFrame) -> list[Column]:
    columns = [name for name in _MERGE_FUNCTIONS if name in totals.columns]
    return [F.expr(f"{_MERGE_FUNCTIONS[name]}({name}) AS {name}") for name in columns]


def _long_gap_aggregates(count_expr: str) -> list[Column]:
    """Build the long-gap count and sum, where each row's ``gap`` occurs ``count_expr`` times."""
    return [
        F.expr(f"sum(if(gap > usual_gap, {count_expr}, 0)) AS long_gaps"),
        F.expr(f"sum(if(gap > usual_gap, {count_expr} * gap, 0)) AS long_gap_time"),
    ]


def _with_sequence_columns(
    totals: DataFrame, partition_keys: Sequence[str], order_column: str
) -> DataFrame:
    """Add cumulative weights and purchase gaps within each window partition.

    ``earlier`` and ``so_far`` are the exclusive and inclusive running weights. ``gap`` is the time
    since the group's previous purchase, and ``usual_gap`` is the group's mean interval, rounded
    down to a microsecond.
    """
    time_window = Window.partitionBy(*partition_keys).orderBy(order_column)
    preceding_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*partition_keys, "group_id").orderBy(order_column)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "*",
        F.zeroifnull(F.sum("weight").over(preceding_window)).alias("earlier"),
        F.sum("weight").over(time_window).alias("so_far"),
    ).withColumns(
        {
            "gap": F.col("first_at") - F.lag("last_at").over(group_window),
            "usual_gap": _mean_gap(full_group_window),
        }
    )


def _build_timeline(
    sales: DataFrame, partition_keys: Sequence[str], reading: Reading
) -> DataFrame:
    """Convert each row to a single-purchase partial aggregate, sequenced within its partition.

    Rows outside the history have a null time. ``CODE`` keeps them only for their discounted lines.
    """
    if reading == Reading.CODE:
        has_weight = F.isnotnull("at")
        discounts = "discounted_lines"
        is_compared = "paid < gross"
    else:
        purchase_window = Window.partitionBy(
            *partition_keys, "at", "transaction_id"
        ).orderBy("group_id")
        has_weight = F.row_number().over(purchase_window) == 1
        discounts = "if(discounted, 1, 0)"
        is_compared = "true"
    # Spark decodes a wide decimal column at every sort and window, but copies an array as is.
    amounts = "if(at IS NULL, NULL, array(group_summ_paid, group_summ, group_cost)) AS amounts"
    purchases = (
        sales.selectExpr("*", amounts)
        .withColumn("weight", has_weight.cast("int"))
        .selectExpr(
            "*", "int(at IS NOT NULL) AS purchases", "at AS first_at", "at AS last_at"
        )
    )
    column_exprs = {
        "weight_before": "if(at IS NULL, NULL, earlier)",
        "weight_through": "so_far",
        "discounts": discounts,
        "discounted": "discounted AND at IS NOT NULL",
        "min_discount": "if(at IS NULL, NULL, min_discount)",
        "net_rows": "int(net IS NOT NULL)",
        "gross_rows": "int(gross IS NOT NULL)",
        "compared_paid": f"if({is_compared}, paid, NULL)",
        "compared_gross": f"if({is_compared}, gross, NULL)",
    }
    return (
        _with_sequence_columns(purchases, partition_keys, "at")
        .selectExpr(
            "*", "amounts[0] AS paid", "amounts[1] AS gross", "amounts[2] AS cost"
        )
        .withColumn("net", margin(F.col("paid"), F.col("cost")))
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    )


def _with_time_slice(sales: DataFrame, hot_customers: HotCustomers) -> DataFrame:
    """Assign a chronological ``slice`` index to the rows of hot customers.

    Even slices lie between boundaries. An odd slice holds the rows exactly on a boundary, or those
    with a null time. It needs no internal ordering, so a ``salt`` can always split it further.
    """
    is_hot = F.col("customer_id").isin(hot_customers.ids)
    lower_bound = F.get(
        array_literal(hot_customers.cuts, "bigint"), F.col("reached") - 1
    )
    is_boundary_or_null = F.isnull("at") | F.col("at").eqNullSafe(lower_bound)
    salt = F.pmod(
        F.xxhash64("transaction_id"),
        max(estimate_task_count(sales), get_shuffle_partitions(sales)),
    )
    return with_bucket_index(sales, "at", hot_customers.cuts, "reached").withColumns(
        {
            "slice": F.when(
                is_hot, F.col("reached") * 2 - is_boundary_or_null.cast("int")
            ),
            "salt": F.when(is_hot & is_boundary_or_null, salt),
        }
    )


def _merge_slices(partials: DataFrame) -> DataFrame:
    """Merge per-slice partial aggregates into totals per customer and group.

    The overall mean gap is unavailable within a slice, so the partials count purchases per
    ``inner_gap`` instead.
    """
    # Sort totals outside the history first, regardless of their original slice.
    partials = partials.withColumn("slice", F.expr("if(first_at IS NULL, -1, slice)"))
    slices = partials.groupBy(*PAIR_KEY, "slice").agg(*_merge_aggregates(partials))
    sequenced = materialize(
        _with_sequence_columns(slices, ["customer_id"], "slice").withColumns(
            {
                "weight_before": F.expr("earlier + weight_before"),
                "weight_through": F.expr(
                    "if(slice % 2 = 0, earlier + weight_through, so_far)"
                ),
            }
        )
    )
    inner_gaps = partitioned_lookup(
        partials.selectExpr(
            *PAIR_KEY, "slice", "inner_gap AS gap", "purchases AS times"
        ),
        sequenced.select(*PAIR_KEY, "slice", "usual_gap"),
        [*PAIR_KEY, "slice"],
        estimate_task_count(partials, SINGLE_SORT_WEIGHT),
    )
    return (
        sequenced.withColumn("times", F.lit(1))
        .unionByName(inner_gaps, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*_merge_aggregates(sequenced), *_long_gap_aggregates("times"))
    )
