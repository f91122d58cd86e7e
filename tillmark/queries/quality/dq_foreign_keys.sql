WITH links(table_name, column_name, missing_value, parent) AS (
    SELECT 'card_transactions', 'customer_card_id', customer_card_id::TEXT, 'cards'
    FROM card_transactions
    UNION ALL SELECT 'receipt_lines', 'transaction_id', transaction_id::TEXT, 'purchases'
    FROM receipt_lines
    UNION ALL SELECT 'receipt_lines', 'sku_id', sku_id::TEXT, 'products' FROM receipt_lines
    UNION ALL SELECT 'store_prices', 'sku_id', sku_id::TEXT, 'products' FROM store_prices
    UNION ALL SELECT 'check_events', 'check_id', check_id::TEXT, 'checks' FROM check_events
    UNION ALL SELECT 'checks', 'task', task, 'tasks' FROM checks
    UNION ALL SELECT 'tasks', 'parent_task', parent_task, 'tasks' FROM tasks
    UNION ALL SELECT 'checks', 'peer', peer, 'peers' FROM checks
    UNION ALL SELECT 'check_events', 'checking_peer', checking_peer, 'peers' FROM check_events
    UNION ALL SELECT 'peer_links', 'peer1', peer1, 'peers' FROM peer_links
    UNION ALL SELECT 'peer_links', 'peer2', peer2, 'peers' FROM peer_links
    UNION ALL SELECT 'time_tracking', 'peer', peer, 'peers' FROM time_tracking),
present(parent, key_value) AS (
    SELECT 'cards', customer_card_id::TEXT FROM cards
    UNION ALL SELECT 'purchases', transaction_id::TEXT FROM card_transactions
    UNION ALL SELECT 'products', sku_id::TEXT FROM product_grid
    UNION ALL SELECT 'checks', check_id::TEXT FROM checks
    UNION ALL SELECT 'tasks', title FROM tasks
    UNION ALL SELECT 'peers', nickname FROM peers)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM links ANTI JOIN present ON present.parent = links.parent AND key_value = missing_value
WHERE missing_value IS NOT NULL GROUP BY ALL
