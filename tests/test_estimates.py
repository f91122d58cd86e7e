"""Tests error bounds of approximate queries and held-out accuracy of ML models."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.helpers import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillmark import Warehouse
from tillmark.operators.retail import learning
from tillmark.operators.retail.customers import is_purchased_as_of
from tillmark.plans.analysis import RetailAnalysis
from tillmark.queries import retail
from tillmark.queries.standard import CHURN_FORECAST_TIME, PREVIOUS_ANALYSIS_DATE
from tillmark.queries.statements import statement

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def run_exact_query(data_dir, name):
    return run_sql(data_dir, statement(name)).to_pandas()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


@parametrize_datasets
def test_approximate_shares_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(retail.approx_sku_share(spark, data_dir))
    exact_rows = collect_sorted_rows(run_sql(data_dir, statement("sku_share_in_group")))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:4] == pytest.approx(exact[2:4], rel=0.05, abs=3)
        assert estimate[4] == min(1, estimate[2] / estimate[3])


def test_churn_forecast_beats_simple_baselines(spark, sample_dir):
    forecast = retail.churn_forecast(spark, sample_dir).toPandas()
    churned = forecast.churned
    probability = forecast.churn_probability
    baseline_auc = compute_roc_auc(forecast.inactive_days, churned)
    assert compute_roc_auc(probability, churned) >= baseline_auc
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0) / 2


def test_churn_forecast_does_not_overfit_noise(spark, tmp_path):
    rng = Random(4)
    timestamps = [
        CHURN_FORECAST_TIME + timedelta(days=rng.uniform(-600, 90)) for _ in range(2500)
    ]
    data_dir = write_tables(
        tmp_path,
        cards=[(card, card) for card in range(450)],
        card_transactions=[
            (i, rng.randrange(450), 1, timestamp)
            for i, timestamp in enumerate(timestamps)
        ],
    )
    forecast = retail.churn_forecast(spark, data_dir).toPandas()
    assert forecast.sort_values(
        "inactive_days"
    ).churn_probability.is_monotonic_increasing


@parametrize_datasets
def test_churn_forecast_has_correct_labels_and_no_future_leakage(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    labels_sql = f"""
        WITH purchases AS ({statement("held_purchases")}),
        aged AS (
            SELECT *, epoch_us(TIMESTAMP '{CHURN_FORECAST_TIME}') - moment AS age FROM purchases)
        SELECT customer_id, min(age) FILTER (age >= 0) / 864e8 AS inactive_days,
               min(age) >= 0 AS churned
        FROM aged WHERE analysed GROUP BY customer_id HAVING max(age) >= 0"""
    forecast = retail.churn_forecast(spark, data_dir)
    assert_results_equal(
        forecast.drop("churn_probability"), run_sql(data_dir, labels_sql)
    )
    assert all(0 <= row[3] <= 1 for row in collect_sorted_rows(forecast))
    warehouse = Warehouse(spark, data_dir)
    past_purchases = (
        warehouse["card_transactions"]
        .where(is_purchased_as_of(CHURN_FORECAST_TIME))
        .repartition(3)
    )
    as_of_forecast = learning.forecast_churn(
        warehouse["cards"], past_purchases, CHURN_FORECAST_TIME
    )
    assert collect_sorted_rows(as_of_forecast.drop("churned")) == collect_sorted_rows(
        forecast.drop("churned")
    )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, sample_dir
):
    first_purchases_sql = f"""
        SELECT customer_id, group_id, min(transaction_datetime) <= '{PREVIOUS_ANALYSIS_DATE}'
        FROM ({statement("held_purchases")})
        JOIN receipt_lines USING (transaction_id) JOIN product_grid USING (sku_id)
        WHERE analysed AND group_id IS NOT NULL GROUP BY customer_id, group_id"""
    train_groups = defaultdict(set)
    held_out_pairs = set()
    for customer, group, is_train in collect_sorted_rows(
        run_sql(sample_dir, first_purchases_sql)
    ):
        if is_train:
            train_groups[customer].add(group)
        else:
            held_out_pairs.add((customer, group))
    buyer_counts = Counter(
        group for groups in train_groups.values() for group in groups
    )
    popular_groups = sorted(
        buyer_counts, key=lambda group: (-buyer_counts[group], group)
    )
    recommendations = defaultdict(dict)
    for customer, rank, group in collect_sorted_rows(
        retail.next_group_recommendations(spark, sample_dir)
    ):
        recommendations[customer][rank] = group
    hits = baseline_hits = 0
    for customer, purchased_groups in train_groups.items():
        candidates = [
            group for group in popular_groups if group not in purchased_groups
        ]
        assert list(recommendations[customer]) == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert len(set(recommendations[customer].values()) & set(candidates)) == len(
            candidates[:5]
        )
        hits += sum(
            (customer, group) in held_out_pairs
            for group in recommendations[customer].values()
        )
        baseline_hits += sum(
            (customer, group) in held_out_pairs for group in candidates[:5]
        )
    assert hits >= 1.1 * baseline_hits


def test_models_handle_identical_customers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cards=[(1, 1), (2, 2)],
        card_transactions=[(card, card, None, datetime(2022, 1, 1)) for card in (1, 2)],
        product_grid=[(1, None, 10), (2, None, 20), (3, None, 30)],
        receipt_lines=[(1, 1), (2, 2)],
    )
    assert (
        len(
            {
                cluster
                for _, cluster in collect_sorted_rows(
                    retail.customer_clusters(spark, data_dir)
                )
            }
        )
        == 1
    )
    assert all(
        0 < row[3] < 1
        for row in collect_sorted_rows(retail.churn_forecast(spark, data_dir))
    )
    assert collect_sorted_rows(retail.next_group_recommendations(spark, data_dir)) == [
        (1, 1, 20),
        (2, 1, 10),
    ]
    labels = {
        (row[2], row[4])
        for row in collect_sorted_rows(retail.approx_customer_segments(spark, data_dir))
    }
    assert labels == {("Low", "Rarely")}


@pytest.mark.parametrize(
    "query",
    [
        retail.approx_customer_segments,
        retail.approx_sku_share,
        retail.churn_forecast,
        retail.customer_clusters,
        retail.next_group_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_clustering_raises_when_not_converged(spark, sample_dir):
    activity = RetailAnalysis(
        Warehouse(spark, sample_dir), CHURN_FORECAST_TIME
    ).activity
    with pytest.raises(learning.NotConvergedError):
        learning.cluster_customers(activity, CHURN_FORECAST_TIME, max_iterations=1)


def test_churn_forecast_warns_without_training_data(spark, empty_dir):
    with pytest.warns(learning.ModelFallbackWarning, match="0 of 0"):
        retail.churn_forecast(spark, empty_dir)
