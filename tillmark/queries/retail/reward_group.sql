-- uses: pair_measures, group_names
SELECT customer_id, group_id, group_name, greatest(step_down, 5)::BIGINT AS offer_discount_depth
FROM pair_measures JOIN group_names USING (group_id)
WHERE reading = 'code' AND idle * n <= 3 * cycle_length AND discounts * 100 < 70 * n
  AND net > 0 AND discount_shows AND step_down < 30
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY discount_order, group_id) = 1
