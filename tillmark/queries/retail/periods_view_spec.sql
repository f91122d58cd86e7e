-- uses: pair_periods
SELECT customer_id, group_id,
       first_date AS first_group_purchase_date, last_date AS last_group_purchase_date,
       n AS group_purchase, cycle_length / (n * 864e8) AS group_frequency,
       CASE WHEN discounted_purchases > 0 THEN min_discount ELSE 0 END AS group_min_discount
FROM pair_periods
