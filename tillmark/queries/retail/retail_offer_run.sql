-- uses: offer_average_check_last_n, offer_visit_frequency, offer_cross_sell, customers_view
WITH book AS (
    SELECT 'average_check' AS offer_kind, * FROM offer_average_check_last_n
    UNION ALL BY NAME SELECT 'visit_frequency' AS offer_kind, * FROM offer_visit_frequency
    UNION ALL BY NAME SELECT 'cross_sell' AS offer_kind, * FROM offer_cross_sell)
SELECT customer_id, offer_kind, group_id, sku_id, required_check_measure,
       required_transactions_count, offer_discount_depth, customer_segment
FROM book JOIN customers_view USING (customer_id)
