SELECT transaction_store_id, group_id, sku_id,
       (sku_retail_price::DECIMAL(27, 6) - sku_purchase_price)::DECIMAL(28, 6) AS margin,
       sku_retail_price
FROM store_prices JOIN product_grid USING (sku_id)
WHERE transaction_store_id IS NOT NULL AND group_id IS NOT NULL AND margin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_store_id, group_id ORDER BY margin DESC, sku_id, sku_retail_price) = 1
