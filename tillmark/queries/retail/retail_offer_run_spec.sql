-- uses: rounded_targets, visit_targets, reward_group_spec, cross_sell_by_reading, customers_view
WITH book AS (
    SELECT 'average_check' AS offer_kind, *
    FROM rounded_targets JOIN reward_group_spec USING (customer_id) WHERE method = 'count_spec'
    UNION ALL BY NAME
    SELECT 'visit_frequency' AS offer_kind, *
    FROM visit_targets JOIN reward_group_spec USING (customer_id)
    UNION ALL BY NAME
    SELECT 'cross_sell' AS offer_kind, * FROM cross_sell_by_reading WHERE reading = 'spec')
SELECT customer_id, offer_kind, group_id, sku_id, required_check_measure,
       required_transactions_count, offer_discount_depth, customer_segment
FROM book JOIN customers_view USING (customer_id)
