-- uses: analysed_purchases
WITH visits AS (
    SELECT analysis, customer_id, transaction_store_id AS store, count(*) AS n, max(moment)
        AS latest
    FROM analysed_purchases GROUP BY ALL),
busiest AS (
    SELECT analysis, customer_id, store AS top_store,
           n / sum(n) OVER (PARTITION BY analysis, customer_id) AS top_store_share
    FROM visits
    QUALIFY row_number() OVER (
        PARTITION BY analysis, customer_id
            ORDER BY n DESC, latest DESC, store DESC NULLS LAST) = 1),
last_three AS (
    SELECT analysis, customer_id, transaction_store_id AS store FROM analysed_purchases
    QUALIFY row_number() OVER (
        PARTITION BY analysis, customer_id ORDER BY moment DESC, transaction_id DESC) <= 3)
SELECT analysis, customer_id, top_store, top_store_share,
       CASE WHEN count(DISTINCT store) = 1 THEN min(store) ELSE top_store END
           AS customer_primary_store
FROM busiest JOIN last_three USING (analysis, customer_id)
GROUP BY analysis, customer_id, top_store, top_store_share
