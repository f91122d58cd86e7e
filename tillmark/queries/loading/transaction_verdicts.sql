-- uses: parsed_lines, loaded_cards
-- Each line twice: loaded alone, and loaded together with the waiting cards.
WITH faults AS (
    SELECT l.*, CASE
        WHEN reason IS NOT NULL THEN 'malformed'
        WHEN f[1] IS NULL THEN 'null_key'
        WHEN f[2] IS NOT NULL AND (c.customer_card_id IS NULL OR (c.arrived AND NOT with_cards))
            THEN 'orphan' END AS fault
    FROM (SELECT *, unnest([false, true]) AS with_cards FROM parsed_lines) l
    LEFT JOIN loaded_cards c ON c.customer_card_id = try_cast(f[2] AS BIGINT)
    WHERE feed = 'card_transactions')
SELECT with_cards, feed, line_id, coalesce(fault, CASE
           WHEN f[1]::BIGINT IN (SELECT transaction_id FROM card_transactions)
             OR line_id > min(line_id) OVER (PARTITION BY with_cards, fault, f[1])
           THEN 'duplicate_key' ELSE 'accepted' END) AS verdict,
       f[1]::BIGINT AS transaction_id, f[2]::BIGINT AS customer_card_id,
       f[3]::DECIMAL(18, 6) AS transaction_summ, f[4]::TIMESTAMP AS transaction_datetime,
       f[5]::BIGINT AS transaction_store_id
FROM faults
