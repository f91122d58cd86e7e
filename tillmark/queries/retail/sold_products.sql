SELECT DISTINCT transaction_id, sku_id, group_id
FROM receipt_lines JOIN card_transactions USING (transaction_id) JOIN product_grid USING (sku_id)
WHERE group_id IS NOT NULL
