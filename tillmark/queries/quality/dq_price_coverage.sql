WITH sold AS (
    SELECT transaction_store_id, sku_id, count(*) AS line_count,
           sum(sku_summ)::DECIMAL(28, 6) AS gross_summ
    FROM receipt_lines JOIN card_transactions USING (transaction_id)
    WHERE sku_id IS NOT NULL AND transaction_store_id IS NOT NULL GROUP BY ALL)
SELECT s.transaction_store_id, s.sku_id, count(p.sku_id) AS price_rows, line_count, gross_summ
FROM sold s LEFT JOIN store_prices p
  ON p.transaction_store_id = s.transaction_store_id AND p.sku_id = s.sku_id
GROUP BY ALL HAVING price_rows <> 1
