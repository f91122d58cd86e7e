-- uses: parsed_lines
WITH succeeded AS (
    SELECT check_id, max(event_secs) FILTER (status = 'Success') AS success_secs
    FROM check_events WHERE stage = 'p2p' GROUP BY check_id
    HAVING bool_or(status = 'Success') AND NOT bool_or(status = 'Failure')),
latest AS (
    SELECT * FROM checks JOIN succeeded USING (check_id)
    QUALIFY row_number() OVER (PARTITION BY peer, task
        ORDER BY check_date DESC NULLS LAST, success_secs DESC NULLS LAST, check_id DESC) = 1),
requests AS (
    SELECT line_id, f, check_id,
           CASE WHEN list_count(f) < 4 THEN 'incomplete'
                WHEN check_id IS NULL THEN 'no_passed_review' ELSE 'accepted' END AS verdict
    FROM parsed_lines LEFT JOIN latest ON peer = f[1] AND task = f[2]
    WHERE feed = 'autotest_calls' AND reason IS NULL)
SELECT line_id, verdict, CASE WHEN verdict = 'accepted' THEN check_id END AS check_id,
       CASE WHEN verdict = 'accepted' THEN (SELECT coalesce(max(event_id), 0) FROM check_events)
           + row_number() OVER (PARTITION BY verdict ORDER BY line_id) END AS event_id,
       f[3] AS status, f[4]::INT AS event_secs
FROM requests
