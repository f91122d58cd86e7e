-- uses: customers_view, purchase_history
SELECT coalesce(customer_segment, 0) AS customer_segment, group_id,
       count(DISTINCT customer_id) AS customer_count, count(*) AS purchase_count,
       sum(group_summ_paid)::DECIMAL(28, 6) AS paid_summ,
       (sum(group_summ_paid)::DECIMAL(36, 12) - sum(group_cost))::DECIMAL(30, 12) AS margin
FROM purchase_history JOIN customers_view USING (customer_id)
WHERE group_id IS NOT NULL GROUP BY ALL
