-- uses: periods_view, purchase_history
WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id
               ORDER BY transaction_datetime DESC, transaction_id DESC, group_id NULLS LAST) <= 100
               AS by_row,
           dense_rank() OVER (PARTITION BY customer_id
               ORDER BY transaction_datetime DESC, transaction_id DESC) <= 100 AS by_purchase
    FROM purchase_history)
SELECT customer_id, group_id,
       ((sum(group_summ_paid) FILTER (by_row))::DECIMAL(36, 12)
           - sum(group_cost) FILTER (by_row))::DECIMAL(30, 12) AS group_margin,
       ((sum(group_summ_paid) FILTER (by_purchase))::DECIMAL(36, 12)
           - sum(group_cost) FILTER (by_purchase))::DECIMAL(30, 12) AS group_margin_spec
FROM periods_view JOIN placed USING (customer_id, group_id) GROUP BY ALL
