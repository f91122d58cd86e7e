-- uses: parsed_lines, open_reviews
-- The calls of each triple are applied one after the other, carrying the open check along.
WITH RECURSIVE requests AS (
    SELECT line_id, f[1] AS checking_peer, f[2] AS peer, f[3] AS task, f[4] = 'Start' AS is_start,
           CASE WHEN list_count(f) < 6 THEN 'incomplete'
                WHEN f[1] NOT IN (SELECT nickname FROM peers)
                  OR f[2] NOT IN (SELECT nickname FROM peers) THEN 'unknown_peer' END AS fault
    FROM parsed_lines WHERE feed = 'p2p_calls' AND reason IS NULL),
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY peer, task, checking_peer ORDER BY line_id) AS turn
    FROM requests WHERE fault IS NULL),
applied AS (
    SELECT peer, task, checking_peer, 0::BIGINT AS turn, NULL::BIGINT AS line_id,
           max(check_id) IS NOT NULL AS is_open, false AS accepted,
           max(check_id) AS stored_check, NULL::BIGINT AS opening_line
    FROM queued LEFT JOIN open_reviews USING (peer, task, checking_peer)
    GROUP BY peer, task, checking_peer
    UNION ALL
    SELECT peer, task, checking_peer, q.turn, q.line_id,
           CASE WHEN is_start <> is_open THEN NOT is_open ELSE is_open END, is_start <> is_open,
           stored_check, CASE WHEN is_start AND NOT is_open THEN q.line_id ELSE opening_line END
    FROM applied a JOIN queued q USING (peer, task, checking_peer) WHERE q.turn = a.turn + 1),
opened AS (
    SELECT opening_line,
           (SELECT coalesce(max(check_id), 0) FROM checks) + row_number() OVER (ORDER BY line_id)
               AS new_check
    FROM applied WHERE opening_line = line_id)
SELECT r.line_id, r.peer, r.checking_peer, is_start,
       coalesce(fault, CASE WHEN accepted THEN 'accepted' WHEN is_start THEN 'already_open'
                            ELSE 'not_open' END) AS verdict,
       CASE WHEN accepted THEN coalesce(new_check, stored_check) END AS check_id,
       CASE WHEN accepted THEN (SELECT coalesce(max(event_id), 0) FROM check_events)
           + row_number() OVER (PARTITION BY accepted ORDER BY r.line_id) END AS event_id
FROM requests r LEFT JOIN applied USING (line_id) LEFT JOIN opened USING (opening_line)
