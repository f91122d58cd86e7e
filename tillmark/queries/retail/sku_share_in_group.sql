-- uses: sold_products
WITH per_group AS (
    SELECT group_id, count(DISTINCT transaction_id) AS group_transactions
    FROM sold_products GROUP BY ALL)
SELECT sku_id, group_id, count(*) AS sku_transactions, group_transactions,
       count(*) / group_transactions AS share
FROM sold_products JOIN per_group USING (group_id) GROUP BY sku_id, group_id, group_transactions
