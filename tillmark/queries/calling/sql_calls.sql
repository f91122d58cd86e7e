-- uses: offer_average_check_last_n, offer_cross_sell, groups_view, periods_view
WITH visits AS (
    SELECT customer_id, count(*)::HUGEINT AS n, nullif(max(moment) - min(moment), 0) AS span
    FROM held_purchases WHERE analysed GROUP BY customer_id),
favourites AS (
    SELECT customer_id, group_id, step_up, s.customer_primary_store AS transaction_store_id
    FROM pair_measures JOIN customer_primary_store s USING (customer_id)
    WHERE reading = 'code' AND idle * n <= 10 * cycle_length AND deviation < cycle_length * (n - 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, group_id) <= 10),
calls(call_name, customer_id, group_id, peer, amount) AS (
    SELECT 'groups_view', customer_id, group_id, NULL::VARCHAR, group_margin FROM groups_view
    UNION ALL
    SELECT 'offer_average_check_last_n', customer_id, group_id, NULL, required_check_measure
    FROM offer_average_check_last_n
    UNION ALL
    SELECT 'offer_visit_frequency', customer_id, group_id, NULL,
           ((2 * n * 7 * 86400000000 + span) // (2 * span) + 1)::BIGINT
    FROM visits JOIN reward_group USING (customer_id)
    UNION ALL
    SELECT 'offer_cross_sell', customer_id, group_id, NULL, step_up::BIGINT
    FROM favourites JOIN best_margin_sku USING (transaction_store_id, group_id)
    WHERE sku_id IN (SELECT sku_id FROM sku_share_in_group) AND sku_retail_price <> 0
      AND 100 * margin * sign(sku_retail_price) >= step_up::DECIMAL(24, 0) * abs(sku_retail_price)
    UNION ALL
    SELECT 'group_margin_last_n', customer_id, group_id, NULL,
           sum(group_summ_paid)::DECIMAL(36, 12) - sum(group_cost)
    FROM periods_view LEFT JOIN (
        FROM purchase_history QUALIFY row_number() OVER (PARTITION BY customer_id
            ORDER BY transaction_datetime DESC, transaction_id DESC, group_id NULLS LAST) <= 200
    ) USING (customer_id, group_id) GROUP BY customer_id, group_id
    UNION ALL
    SELECT 'stayed_all_day', NULL, NULL, peer, count(*) FROM time_tracking
    WHERE visit_date = '2023-03-10' AND peer IS NOT NULL AND direction IS NOT NULL
    GROUP BY peer HAVING count(*) <= 2
    UNION ALL
    SELECT 'early_arrivers', NULL, NULL, peer, count(*) FROM time_tracking
    WHERE direction = 1 AND visit_secs < 12 * 3600 AND peer IS NOT NULL
    GROUP BY peer HAVING count(*) >= 5
    UNION ALL
    (SELECT 'most_friends', NULL, NULL, nickname, count(peer2) AS friends
     FROM peers LEFT JOIN peer_links ON peer1 = nickname AND kind = 'friend'
     GROUP BY nickname ORDER BY friends DESC, nickname LIMIT 10))
SELECT * REPLACE (amount::DECIMAL(30, 12) AS amount) FROM calls
