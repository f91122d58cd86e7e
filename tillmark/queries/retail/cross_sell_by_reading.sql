-- uses: favourite_groups, best_margin_sku, sku_share_in_group
SELECT reading, customer_id, f.group_id, b.sku_id, sku_name, step_up::BIGINT AS offer_discount_depth
FROM favourite_groups f
JOIN best_margin_sku b ON b.group_id = f.group_id
    AND b.transaction_store_id = f.customer_primary_store
JOIN sku_share_in_group s ON s.sku_id = b.sku_id
JOIN product_grid g ON g.sku_id = b.sku_id
WHERE s.share <= 1 AND sku_retail_price <> 0
  AND 30 * margin * sign(sku_retail_price) >= step_up::DECIMAL(24, 0) * abs(sku_retail_price)
