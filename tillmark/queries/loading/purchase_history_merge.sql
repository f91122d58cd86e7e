-- uses: analysed_purchases, price_and_line_verdicts, purchase_history
WITH all_lines AS (
    SELECT transaction_id, sku_id, sku_amount, sku_summ, sku_summ_paid FROM receipt_lines
    UNION ALL
    SELECT f[1]::BIGINT, f[2]::BIGINT, f[3]::DECIMAL(18, 6),
        f[4]::DECIMAL(18, 6), f[5]::DECIMAL(18, 6)
    FROM price_and_line_verdicts WHERE feed = 'receipt_lines' AND verdict = 'accepted'),
all_prices AS (
    SELECT transaction_store_id, sku_id, sku_purchase_price FROM store_prices
    UNION ALL
    SELECT f[1]::BIGINT, f[2]::BIGINT, f[3]::DECIMAL(18, 6)
    FROM price_and_line_verdicts WHERE feed = 'store_prices' AND verdict = 'accepted'),
changed AS (
    SELECT customer_id, transaction_id, transaction_datetime, group_id,
           sum(sku_amount::DECIMAL(38, 6) * sku_purchase_price)::DECIMAL(30, 12) AS group_cost,
           sum(sku_summ)::DECIMAL(28, 6) AS group_summ,
           sum(sku_summ_paid)::DECIMAL(28, 6) AS group_summ_paid
    FROM analysed_purchases
    JOIN all_lines USING (transaction_id)
    JOIN product_grid USING (sku_id)
    JOIN all_prices USING (transaction_store_id, sku_id)
    WHERE analysis = 'next' GROUP BY ALL
    EXCEPT SELECT * FROM purchase_history)
SELECT c.*, CASE WHEN h.transaction_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changed c LEFT JOIN purchase_history h
  ON h.transaction_id = c.transaction_id AND h.group_id IS NOT DISTINCT FROM c.group_id
