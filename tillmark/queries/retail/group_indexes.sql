-- uses: pair_measures
SELECT reading, customer_id, group_id,
       n AS group_purchase, cycle_length / (n * 864e8) AS group_frequency,
       affinity AS group_affinity_index,
       idle * n / cycle_length AS group_churn_rate,
       deviation / (cycle_length * (n - 1)) AS group_stability_index,
       discounts / n AS group_discount_share,
       min_discount AS group_minimum_discount,
       paid_fraction AS group_average_discount,
       margin::DECIMAL(30, 12) AS group_margin
FROM pair_measures
