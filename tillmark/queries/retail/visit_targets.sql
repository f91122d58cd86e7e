-- uses: held_purchases
WITH spans AS (
    SELECT customer_id, count(*)::HUGEINT AS n, nullif(max(moment) - min(moment), 0) AS span
    FROM held_purchases WHERE analysed GROUP BY customer_id)
SELECT customer_id,
       TIMESTAMP '2022-09-01 00:00:00' AS start_date, TIMESTAMP '2022-10-01 00:00:00' AS end_date,
       ((2 * n * 30 * 86400000000 + span) // (2 * span) + 1)::BIGINT AS required_transactions_count
FROM spans
