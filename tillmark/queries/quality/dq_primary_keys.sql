-- uses: stored_keys, parsed_lines
WITH occurrences AS (
    SELECT *, true AS is_stored FROM stored_keys
    UNION ALL
    SELECT feed, f[1], false FROM parsed_lines
    WHERE reason IS NULL
      AND feed IN ('cards', 'card_transactions', 'peers', 'peer_links', 'time_tracking'))
SELECT feed AS table_name, key_value, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS incoming_rows
FROM occurrences GROUP BY feed, key_value HAVING key_value IS NULL OR count(*) > 1
