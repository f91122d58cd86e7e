-- uses: parsed_lines, loaded_transactions
SELECT *, CASE
    WHEN reason IS NOT NULL THEN 'malformed'
    WHEN f[2] IS NOT NULL AND f[2]::BIGINT NOT IN (SELECT sku_id FROM product_grid) THEN 'orphan'
    WHEN feed = 'receipt_lines' AND f[1] IS NOT NULL
     AND f[1]::BIGINT NOT IN (SELECT transaction_id FROM loaded_transactions) THEN 'orphan'
    ELSE 'accepted' END AS verdict
FROM parsed_lines WHERE feed IN ('store_prices', 'receipt_lines')
