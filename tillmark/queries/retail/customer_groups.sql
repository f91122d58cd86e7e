-- uses: held_purchases
SELECT customer_id, group_id, count(DISTINCT sku_id) AS sku_count
FROM held_purchases JOIN receipt_lines USING (transaction_id) JOIN product_grid USING (sku_id)
WHERE group_id IS NOT NULL GROUP BY ALL
