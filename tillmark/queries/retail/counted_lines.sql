-- uses: held_purchases
-- Each receipt line of the history, once for every price that its store lists for it.
SELECT p.customer_id, p.transaction_id, p.transaction_datetime, p.moment, g.group_id,
       l.sku_amount::DECIMAL(38, 6) * s.sku_purchase_price AS line_cost,
       l.sku_summ, l.sku_summ_paid, l.sku_discount,
       (l.sku_discount::DECIMAL(38, 6) * 1000000)::HUGEINT * sign(l.sku_summ) AS cut,
       (abs(nullif(l.sku_summ, 0))::DECIMAL(38, 6) * 1000000)::HUGEINT AS gross
FROM held_purchases p
JOIN receipt_lines l ON l.transaction_id = p.transaction_id
JOIN product_grid g ON g.sku_id = l.sku_id
JOIN store_prices s ON s.sku_id = l.sku_id AND s.transaction_store_id = p.transaction_store_id
WHERE p.analysed
