"""Machine learning alternatives to the rules for churn, segmentation and cross-selling."""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import add, mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.times import micros_between, timestamp
from tillmark.operators.cooccurrence import (
    collect_item_sets,
    assign_item_slots,
    compute_neighbour_scores,
)
from tillmark.operators.retail.customers import (
    aggregate_customer_activity,
    join_card_holders,
    idle_micros,
    micros_to_days,
    is_purchased_as_of,
    with_measures,
)
from tillmark.operators.retail.products import join_product_groups
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.scratch import materialize
from tillmark.session import map_concurrently

_RIDGE_PENALTY = 2.0

# Floating-point sums vary in their last bits between runs; round fitted values for reproducibility.
_FIT_DECIMAL_PLACES = 6

_CUSTOMERS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8


class ModelFallbackWarning(UserWarning):
    """The training data has no usable signal, so a heuristic is used instead of the model."""


class NotConvergedError(RuntimeError):
    """A model did not converge within its iteration limit."""


def _build_feature_snapshot(
    period_activity: DataFrame, as_of: datetime, period: int
) -> DataFrame:
    """Build customer features at ``as_of``, the end of ``period``, and next-period churn labels."""
    is_observed = F.col("period") <= period
    transaction_count = F.col("transaction_count")

    def days_since(purchase_time: Column) -> Column:
        return micros_to_days(micros_between(purchase_time, timestamp(as_of)))

    return (
        period_activity.groupBy("customer_id")
        .agg(
            days_since(F.max(F.when(is_observed, F.col("last_purchase")))).alias(
                "inactive_days"
            ),
            days_since(F.min(F.when(is_observed, F.col("first_purchase")))).alias(
                "known_days"
            ),
            F.sum(F.when(is_observed, transaction_count)).alias("visits"),
            F.sum(
                F.when(F.col("period") == period, transaction_count).otherwise(0)
            ).alias("recent_visits"),
            F.bool_and(F.col("period") != period + 1).alias("churned"),
        )
        .dropna(subset="visits")
    )


@dataclass(frozen=True)
class _LogisticModel:
    """A logistic regression of churn on log-transformed features."""

    features: Sequence[Column]
    weights: Sequence[float]
    intercept: float
    information_criterion: float

    @classmethod
    def fit(
        cls,
        training_data: DataFrame,
        num_samples: int,
        raw_features: Sequence[Column | str],
    ) -> _LogisticModel:
        features = [F.log1p(feature) for feature in raw_features]
        examples = training_data.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_RIDGE_PENALTY / num_samples).fit(examples)
        weights = model.coefficients.toArray().round(_FIT_DECIMAL_PLACES).tolist()
        intercept = round(model.intercept, _FIT_DECIMAL_PLACES)
        deviance = 2 * num_samples * model.summary.objectiveHistory[-1]
        return cls(
            features,
            weights,
            intercept,
            deviance + len(weights) * math.log(num_samples),
        )

    def probability(self) -> Column:
        logit = reduce(add, map(mul, self.features, self.weights), self.intercept)
        return 1 / (1 + F.exp(-logit))


def _fit_churn_model(training_data: DataFrame, horizon_days: int) -> Column:
    """Fit a churn model on a historical snapshot and return its probability expression.

    Features other than inactivity are used only if they improve the Bayesian information
    criterion. If the training data does not even show that inactivity predicts churn, warn and
    fall back to a heuristic.
    """
    inactive_days = F.col("inactive_days")
    mean_interval = (F.col("known_days") - inactive_days + horizon_days / 3) / F.col(
        "visits"
    )
    extra_features = [
        "known_days",
        "visits",
        "recent_visits",
        inactive_days / mean_interval,
    ]

    def fall_back_to_heuristic(reason: str) -> Column:
        warnings.warn(
            f"churn is not learned: {reason}", ModelFallbackWarning, stacklevel=4
        )
        return inactive_days / (inactive_days + horizon_days)

    num_samples, num_churned = training_data.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_samples):
        return fall_back_to_heuristic(
            f"{num_churned} of {num_samples} earlier customers churned"
        )
    baseline_model, full_model = map_concurrently(
        training_data.sparkSession,
        lambda raw_features: _LogisticModel.fit(
            training_data, num_samples, raw_features
        ),
        [[inactive_days], [inactive_days, *extra_features]],
    )
    if full_model.information_criterion < baseline_model.information_criterion:
        return full_model.probability()
    if baseline_model.weights[0] <= 0:
        return fall_back_to_heuristic(
            "inactive customers were not the likelier to churn"
        )
    return baseline_model.probability()


def forecast_churn(
    cards: DataFrame,
    transactions: DataFrame,
    forecast_time: datetime,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's probability of no purchase in the horizon after ``forecast_time``.

    The model is trained on a snapshot from one horizon earlier, so no data after the forecast time
    leaks into training. ``churned`` is the actual outcome.
    """
    horizon = timedelta(days=horizon_days)
    # Period 0 ends at the forecast time; period -2 extends back to the start of the history.
    period = F.coalesce(
        *(
            F.when(is_purchased_as_of(forecast_time + offset * horizon), offset)
            for offset in range(-2, 2)
        )
    )
    period_transactions = transactions.where(
        is_purchased_as_of(forecast_time + horizon)
    ).withColumn("period", period)
    period_activity = materialize(
        aggregate_customer_activity(cards, period_transactions, "period")
    )
    training_data = materialize(
        _build_feature_snapshot(period_activity, forecast_time - horizon, -1)
    )
    return _build_feature_snapshot(period_activity, forecast_time, 0).select(
        "customer_id",
        "inactive_days",
        "churned",
        _fit_churn_model(training_data, horizon_days).alias("churn_probability"),
    )


def cluster_customers(
    activity: DataFrame,
    as_of: datetime,
    num_clusters: int = 8,
    seed: int = 7,
    max_iterations=1000,
) -> DataFrame:
    """Cluster customers by k-means on their standardised log spend, frequency and inactivity.

    ``activity`` is read several times, so pass it materialized. Raises ``NotConvergedError`` if
    the centroids do not converge within ``max_iterations``.
    """
    customer_metrics = with_measures(activity)
    log_features = [
        F.log1p(F.greatest("customer_average_check", F.lit(0.0))),
        F.log1p("customer_frequency"),
        F.log1p(micros_to_days(idle_micros(as_of))),
    ]
    stat_exprs = (
        F.struct(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for feature in log_features
    )
    num_customers, *feature_stats = customer_metrics.agg(
        F.count("*"), *stat_exprs
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customer_metrics.select("customer_id", F.lit(0).alias("cluster_id"))
    standardised = [
        (
            F.round((feature - mean) / stddev, _FIT_DECIMAL_PLACES)
            if stddev
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]
    features = array_to_vector(F.array(*standardised))
    points = customer_metrics.select("customer_id", features.alias("features"))
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = max(_MIN_PARTITIONS, num_customers // _CUSTOMERS_PER_PARTITION)
    partitioned = points.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    # One extra iteration distinguishes convergence exactly at the limit from non-convergence.
    model = KMeans(k=num_clusters, seed=seed, maxIter=max_iterations + 1, tol=0.01).fit(
        partitioned
    )
    if model.summary.numIter > max_iterations:
        raise NotConvergedError(
            f"the clusters still moved after {max_iterations} iterations"
        )
    return model.transform(points).select(
        "customer_id", F.col("prediction").alias("cluster_id")
    )


def recommend_next_groups(
    cards: DataFrame,
    transactions: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: datetime,
    top_n: int = 5,
) -> DataFrame:
    """Recommend the ``top_n`` new groups most similar to each customer's purchases by ``as_of``."""
    purchases = join_card_holders(cards, transactions.where(is_purchased_as_of(as_of)))
    purchased_lines = lookup(
        join_product_groups(lines, products), purchases, ["transaction_id"]
    )
    slots = assign_item_slots(products, "group_id")
    scores = compute_neighbour_scores(
        collect_item_sets(purchased_lines, "customer_id", slots), slots
    )
    recommendations = top_n_per_group(
        scores, ["customer_id"], [F.desc("score"), "group_id"], top_n
    )
    return recommendations.select("customer_id", "place", "group_id")
