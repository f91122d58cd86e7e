-- uses: purchase_history, pair_measures
WITH settings AS (
    FROM unnest([1, 2, 3, 5, 10]) churns(churn_limit),
         unnest([30, 50, 70, 100]) shares(share_limit),
         unnest([10, 20, 30]) margins(margin_share)),
spending AS (
    SELECT customer_id, group_id, avg(group_summ) AS spent FROM purchase_history GROUP BY ALL),
chosen AS (
    SELECT settings.*, customer_id, group_id, greatest(step_down, 5)::BIGINT AS depth, spent
    FROM pair_measures JOIN spending USING (customer_id, group_id), settings
    WHERE reading = 'code' AND idle * n <= churn_limit * cycle_length
      AND discounts * 100 < share_limit * n AND net > 0 AND discount_shows
      AND step_down < margin_share
    QUALIFY row_number() OVER (PARTITION BY churn_limit, share_limit, margin_share, customer_id
        ORDER BY discount_order, group_id) = 1),
usual AS (
    SELECT settings.*, customer_id, group_id AS usual_group FROM chosen, settings
    WHERE (chosen.churn_limit, chosen.share_limit, chosen.margin_share) = (3, 70, 30))
SELECT churn_limit, share_limit, margin_share, count(group_id) AS rewarded_customers,
       avg(depth) AS mean_depth, coalesce(sum(depth * spent / 100), 0) AS discount_cost,
       count(*) FILTER (group_id IS DISTINCT FROM usual_group) AS changed_customers
FROM settings LEFT JOIN (
    FROM chosen FULL JOIN usual USING (churn_limit, share_limit, margin_share, customer_id)
) USING (churn_limit, share_limit, margin_share)
GROUP BY ALL
