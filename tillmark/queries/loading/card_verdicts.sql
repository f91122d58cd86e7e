-- uses: parsed_lines
SELECT *, CASE
    WHEN reason IS NOT NULL THEN 'malformed'
    WHEN f[1] IS NULL THEN 'null_key'
    WHEN f[1]::BIGINT IN (SELECT customer_card_id FROM cards)
      OR line_id > min(line_id) OVER (PARTITION BY f[1]) THEN 'duplicate_key'
    ELSE 'accepted' END AS verdict
FROM parsed_lines WHERE feed = 'cards'
