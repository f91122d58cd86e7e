-- uses: review_call_outcomes, ledger_upsert
-- Stored rows have no line. Each autotest call looks at all the rows from before its own.
WITH reviews AS (
    SELECT r.*, f FROM review_call_outcomes r JOIN parsed_lines USING (line_id)),
all_checks AS (
    SELECT *, NULL AS line_id FROM checks
    UNION ALL
    SELECT check_id, peer, f[3], f[5]::DATE, line_id
    FROM reviews WHERE verdict = 'accepted' AND is_start),
reviewed AS (
    SELECT check_id, stage, status, event_secs, NULL AS line_id FROM check_events
    UNION ALL
    SELECT check_id, 'p2p', f[4], f[6]::INT, line_id FROM reviews WHERE verdict = 'accepted'),
requests AS (FROM parsed_lines WHERE feed = 'autotest_calls' AND reason IS NULL),
passed_by_then AS (
    SELECT a.line_id, c.check_id, check_date, max(event_secs) FILTER (status = 'Success') AS secs
    FROM requests a
    JOIN all_checks c ON peer = f[1] AND task = f[2] AND coalesce(c.line_id < a.line_id, true)
    JOIN reviewed e ON e.check_id = c.check_id AND coalesce(e.line_id < a.line_id, true)
    WHERE stage = 'p2p' AND list_count(f) = 4 GROUP BY a.line_id, c.check_id, check_date
    HAVING bool_or(status = 'Success') AND NOT bool_or(status = 'Failure')),
autotests AS (
    SELECT line_id, f[3] AS status, check_id,
           CASE WHEN list_count(f) < 4 THEN 'incomplete'
                WHEN check_id IS NULL THEN 'no_passed_review' ELSE 'accepted' END AS verdict
    FROM requests LEFT JOIN passed_by_then USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY line_id
        ORDER BY check_date DESC NULLS LAST, secs DESC NULLS LAST, check_id DESC) = 1),
final_logs AS (
    SELECT check_id, list(stage || ' ' || status) AS log
    FROM (SELECT check_id, stage, status FROM reviewed
          UNION ALL SELECT check_id, 'autotest', status FROM autotests)
    GROUP BY check_id),
calls AS (
    SELECT line_id, 'p2p_calls' AS feed, verdict, check_id,
           CASE WHEN verdict = 'accepted' AND is_start THEN coalesce(points_amount, 0) + count(*)
               OVER (PARTITION BY r.checking_peer, peer, verdict, is_start ORDER BY line_id)
           END AS points_amount
    FROM reviews r LEFT JOIN ledger_upsert l
        ON l.checking_peer = r.checking_peer AND checked_peer = peer
    UNION ALL
    SELECT line_id, 'autotest_calls', verdict, check_id, NULL FROM autotests)
SELECT calls.*, CASE
    WHEN verdict <> 'accepted' THEN NULL
    WHEN list_has_any(log, ['p2p Failure', 'autotest Failure']) THEN 'failed'
    WHEN list_contains(log, 'p2p Success')
     AND (list_contains(log, 'autotest Success') OR NOT list_contains(log, 'autotest Start'))
        THEN 'passed'
    ELSE 'pending' END AS outcome
FROM calls LEFT JOIN final_logs USING (check_id)
