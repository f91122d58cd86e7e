"""Queries that call reports, views and offers as SQL table functions."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.queries.standard import ANALYSIS_DATE, TODAY
from tillmark.sources.warehouse import Warehouse
from tillmark.sql import register_functions

_SAMPLE_CALLS_SQL = """
SELECT call_name, customer_id, group_id, peer, CAST(amount AS DECIMAL(30, 12)) AS amount FROM (
    SELECT 'offer_average_check_last_n', customer_id, group_id, NULL, required_check_measure
    FROM offer_average_check_last_n(100, 1.15, 3, 70, 30)
    UNION ALL
    SELECT 'offer_visit_frequency', customer_id, group_id, NULL, required_transactions_count
    FROM offer_visit_frequency(TIMESTAMP_NTZ '2022-08-11', TIMESTAMP_NTZ '2022-08-18')
    UNION ALL
    SELECT 'offer_cross_sell', customer_id, group_id, NULL, offer_discount_depth
    FROM offer_cross_sell(10, max_churn => 10, max_stability => 1, margin_share => 100)
    UNION ALL
    SELECT 'groups_view', customer_id, group_id, NULL, group_margin FROM groups_view()
    UNION ALL
    SELECT 'group_margin_last_n', customer_id, group_id, NULL, group_margin
    FROM group_margin_last_n(200)
    UNION ALL
    SELECT 'stayed_all_day', NULL, NULL, peer, record_count FROM stayed_all_day(DATE '2023-03-10')
    UNION ALL
    SELECT 'early_arrivers', NULL, NULL, peer, entry_count FROM early_arrivers('12:00:00', 5)
    UNION ALL
    SELECT 'most_friends', NULL, NULL, peer, friends_count
    FROM most_friends(10) WHERE reading = 'code'
) AS calls(call_name, customer_id, group_id, peer, amount)"""


def sql_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call eight offer, view and report functions from SQL, each with its own arguments."""
    register_functions(Warehouse(spark, data_dir), ANALYSIS_DATE, TODAY)
    return spark.sql(_SAMPLE_CALLS_SQL)
