-- uses: groups_view, pair_measures
SELECT customer_id, group_id, group_affinity_index, group_churn_rate, group_discount_share,
       group_minimum_discount,
       (net * 1000000)::DECIMAL(38, 6) * 1000000 / (net_rows * 1e12) AS group_margin,
       (dense_rank() OVER (PARTITION BY customer_id ORDER BY affinity DESC))::INT AS affinity_rank
FROM groups_view JOIN pair_measures USING (customer_id, group_id) WHERE reading = 'code'
