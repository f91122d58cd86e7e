-- uses: analysed_purchases, stores_by_analysis
WITH totals AS (
    SELECT analysis, customer_id, sum(amount) AS spent, count(amount) AS amounts, count(*) AS n,
           max(moment) - min(moment) AS span, max(cutoff) - max(moment) AS idle
    FROM analysed_purchases GROUP BY analysis, customer_id),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY analysis) AS everyone,
           row_number() OVER (PARTITION BY analysis
               ORDER BY spent * 100000000000000 // amounts DESC NULLS LAST, customer_id)
                   AS by_spend,
           row_number() OVER (PARTITION BY analysis
               ORDER BY span * 100000000000000 // n, customer_id) AS by_frequency
    FROM totals),
levels AS (
    SELECT *,
           (by_spend * 100 <= everyone * 10)::INT + (by_spend * 100 <= everyone * 35)::INT AS a,
           (by_frequency * 100 <= everyone * 10)::INT
               + (by_frequency * 100 <= everyone * 35)::INT AS f,
           CASE WHEN span > 0 THEN (idle * n > 2 * span)::INT + (idle * n > 5 * span)::INT END AS c
    FROM placed)
SELECT analysis, customer_id,
       spent / (amounts * 1000000) AS customer_average_check,
       ['Low', 'Medium', 'High'][a + 1] AS customer_average_check_segment,
       span / (n * 864e8) AS customer_frequency,
       ['Rarely', 'Occasionally', 'Often'][f + 1] AS customer_frequency_segment,
       idle / 864e8 AS customer_inactive_period,
       idle * n / nullif(span, 0) AS customer_churn_rate,
       ['Low', 'Medium', 'High'][c + 1] AS customer_churn_segment,
       9 * a + 3 * f + c + 1 AS customer_segment,
       customer_primary_store
FROM levels JOIN stores_by_analysis USING (analysis, customer_id)
