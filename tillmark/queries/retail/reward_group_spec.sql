-- uses: pair_measures, group_names
SELECT customer_id, group_id, group_name, step_up::BIGINT AS offer_discount_depth
FROM pair_measures JOIN group_names USING (group_id)
WHERE reading = 'spec' AND idle * n <= 3 * cycle_length AND discounts * 100 < 70 * n
  AND (step_up * 10 * net_rows)::DECIMAL(38, 12) < 3 * net
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, group_id) = 1
