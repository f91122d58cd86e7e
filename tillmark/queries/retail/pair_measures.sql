-- uses: pair_periods, purchase_history, held_purchases
-- The totals of each customer and group, once per reading.
WITH within_span AS (
    SELECT p.customer_id, p.group_id,
           count(*) AS span_rows, count(DISTINCT h.transaction_id) AS span_purchases
    FROM pair_periods p JOIN purchase_history h
      ON h.customer_id = p.customer_id AND h.transaction_datetime BETWEEN first_date AND last_date
    GROUP BY ALL),
gaps AS (
    SELECT *, epoch_us(transaction_datetime) - epoch_us(lag(transaction_datetime) OVER (
               PARTITION BY customer_id, group_id ORDER BY transaction_datetime)) AS gap
    FROM purchase_history),
totals AS (
    SELECT customer_id, group_id,
           sum(abs(n::HUGEINT * gap - cycle_length)) AS deviation,
           sum(group_summ_paid)::DECIMAL(36, 12) - sum(group_cost) AS margin,
           sum(group_summ_paid - group_cost) AS net, count(group_summ_paid - group_cost)
               AS net_rows,
           sum(group_summ_paid)::DOUBLE / nullif(sum(group_summ), 0) AS paid_of_all,
           (sum(group_summ_paid) FILTER (group_summ_paid < group_summ))::DOUBLE
               / nullif(sum(group_summ) FILTER (group_summ_paid < group_summ), 0) AS paid_of_reduced
    FROM gaps JOIN pair_periods USING (customer_id, group_id) GROUP BY customer_id, group_id),
reduced_lines AS (
    SELECT customer_id, group_id, count(*) AS discounted_lines
    FROM held_purchases JOIN receipt_lines USING (transaction_id) JOIN product_grid USING (sku_id)
    WHERE sku_discount > 0 GROUP BY ALL),
joined AS (
    SELECT * FROM pair_periods
    JOIN within_span USING (customer_id, group_id)
    JOIN totals USING (customer_id, group_id)
    LEFT JOIN reduced_lines USING (customer_id, group_id))
SELECT 'code' AS reading, *, n / span_rows AS affinity, coalesce(discounted_lines, 0) AS discounts,
       paid_of_reduced AS paid_fraction
FROM joined WHERE discounted_purchases > 0
UNION ALL
SELECT 'spec', *, n / span_purchases, discounted_purchases, paid_of_all FROM joined
