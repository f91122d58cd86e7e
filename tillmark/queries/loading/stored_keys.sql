SELECT 'cards' AS feed, customer_card_id::TEXT AS key_value FROM cards
UNION ALL SELECT 'card_transactions', transaction_id::TEXT FROM card_transactions
UNION ALL SELECT 'peers', nickname FROM peers
UNION ALL SELECT 'peer_links', link_id::TEXT FROM peer_links
UNION ALL SELECT 'time_tracking', record_id::TEXT FROM time_tracking
