-- uses: held_purchases, period_totals, recent_totals
-- 115% of each mean, in hundredths rounded half away from zero.
WITH means AS (
    SELECT 'period' AS method, customer_id, spent, amounts FROM period_totals
    UNION ALL SELECT 'period_spec', customer_id, sum(amount), count(amount) FROM held_purchases
    WHERE analysed AND transaction_datetime >= TIMESTAMP '2020-10-10 00:00:00' GROUP BY customer_id
    UNION ALL SELECT 'count', customer_id, spent, amounts FROM recent_totals
    UNION ALL SELECT 'count_spec', customer_id, spent_spec, amounts_spec FROM recent_totals)
SELECT method, customer_id,
       ((sign(spent) * ((abs(spent) * 115 + amounts * 500000) // (amounts * 1000000)))::BIGINT
           * 0.01)::DECIMAL(18, 2) AS required_check_measure
FROM means
