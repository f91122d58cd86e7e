-- uses: parsed_lines, stored_keys
WITH known AS (
    SELECT nickname FROM peers
    UNION SELECT f[1] FROM parsed_lines WHERE feed = 'peers' AND f[1] IS NOT NULL),
mentions AS (
    SELECT line_id, unnest(CASE feed WHEN 'peer_links' THEN f[3:4] WHEN 'time_tracking'
        THEN f[2:2] END)
               AS nickname
    FROM parsed_lines),
faults AS (
    SELECT *, f[1] AS key_value, CASE
        WHEN reason IS NOT NULL THEN 'malformed'
        WHEN f[1] IS NULL THEN 'null_key'
        WHEN feed = 'time_tracking' AND f[5] NOT IN ('1', '2') THEN 'broken_rule'
        WHEN feed = 'peer_links'
            AND coalesce(f[2], '') NOT IN ('friend', 'recommendation', 'points')
            THEN 'broken_rule'
        WHEN line_id IN (
            SELECT line_id FROM mentions ANTI JOIN known USING (nickname)
            WHERE nickname IS NOT NULL)
            THEN 'orphan' END AS fault
    FROM parsed_lines WHERE feed IN ('peers', 'peer_links', 'time_tracking'))
SELECT line_id, l.feed, coalesce(fault, CASE
    WHEN s.key_value IS NOT NULL
      OR line_id > min(line_id) OVER (PARTITION BY l.feed, fault, l.key_value)
    THEN 'duplicate_key' ELSE 'accepted' END) AS verdict
FROM faults l LEFT JOIN stored_keys s ON s.feed = l.feed AND s.key_value = l.key_value
