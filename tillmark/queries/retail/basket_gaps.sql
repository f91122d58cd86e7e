-- uses: purchase_history, pair_measures
WITH active AS (
    SELECT b.transaction_id, b.customer_id, p.group_id, affinity,
           p.group_id IS NOT NULL AND NOT EXISTS (
               FROM purchase_history h
               WHERE h.transaction_id = b.transaction_id AND h.group_id = p.group_id) AS missed
    FROM (SELECT DISTINCT transaction_id, customer_id, transaction_datetime FROM purchase_history) b
    LEFT JOIN (FROM pair_measures WHERE reading = 'code') p
        ON p.customer_id = b.customer_id AND transaction_datetime BETWEEN first_date AND last_date)
SELECT transaction_id, customer_id, count(group_id) AS active_groups,
       count(*) FILTER (missed) AS missed_groups,
       first(group_id ORDER BY affinity DESC, group_id) FILTER (missed) AS top_missed_group_id
FROM active GROUP BY ALL
