-- uses: held_purchases
WITH marked AS (
    SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY moment DESC) <= 100 AS recent,
           analysed AND row_number() OVER (PARTITION BY customer_id, analysed
               ORDER BY moment DESC, transaction_id DESC) <= 100 AS recent_spec
    FROM held_purchases WHERE moment IS NOT NULL)
SELECT customer_id,
       sum(amount) FILTER (recent) AS spent, count(amount) FILTER (recent) AS amounts,
       sum(amount) FILTER (recent_spec) AS spent_spec,
       count(amount) FILTER (recent_spec) AS amounts_spec
FROM marked GROUP BY customer_id
