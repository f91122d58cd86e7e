-- uses: retail_offer_run, held_purchases
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY moment, transaction_id) AS turn
    FROM held_purchases
    WHERE transaction_datetime BETWEEN TIMESTAMP '2022-09-01' AND TIMESTAMP '2022-10-01'),
met AS (
    SELECT o.*, count(turn) AS campaign_visits,
           arg_min(v.transaction_id, turn) FILTER (
               transaction_summ >= required_check_measure OR turn = required_transactions_count
               OR bought.sku_id IS NOT NULL) AS reward_transaction_id
    FROM retail_offer_run o LEFT JOIN visits v ON v.customer_id = o.customer_id
    LEFT JOIN (SELECT DISTINCT transaction_id, sku_id FROM receipt_lines WHERE sku_amount > 0)
      AS bought ON bought.transaction_id = v.transaction_id AND bought.sku_id = o.sku_id
    GROUP BY ALL),
based AS (
    SELECT *, (SELECT coalesce(sum(sku_summ), 0)
               FROM receipt_lines l JOIN product_grid p USING (sku_id)
               WHERE l.transaction_id = met.reward_transaction_id AND p.group_id = met.group_id
                 AND p.sku_id = coalesce(met.sku_id, p.sku_id)) AS base
    FROM met)
SELECT customer_id, offer_kind, group_id, offer_discount_depth, campaign_visits,
       reward_transaction_id, base::DECIMAL(28, 6) AS reward_base,
       greatest(round(base * offer_discount_depth * 0.01, 2), 0)::DECIMAL(28, 2) AS reward_amount
FROM based
