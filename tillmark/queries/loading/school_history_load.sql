WITH judged_checks AS (
    SELECT *, if(peer NOT IN (SELECT nickname FROM peers) AND peer IS NOT NULL,
                 'orphan', 'accepted') AS verdict
    FROM checks),
kept_checks AS (FROM judged_checks WHERE verdict = 'accepted'),
screened AS (
    SELECT *, CASE
        WHEN xp_amount < 0 OR status NOT IN ('Start', 'Success', 'Failure') THEN 'broken_rule'
        WHEN check_id IS NOT NULL AND check_id NOT IN (SELECT check_id FROM kept_checks)
          OR checking_peer IS NOT NULL AND checking_peer NOT IN (SELECT nickname FROM peers)
            THEN 'orphan' END AS fault
    FROM check_events WHERE stage IN ('p2p', 'autotest', 'xp')),
passed AS (
    SELECT check_id FROM screened WHERE fault IS NULL AND stage <> 'xp' AND check_id IS NOT NULL
    GROUP BY check_id
    HAVING bool_or(stage = 'p2p' AND status = 'Success')
       AND count(*) FILTER (status = 'Failure') = 0
       AND (count(*) FILTER (stage = 'autotest' AND status = 'Start') = 0
            OR count(*) FILTER (stage = 'autotest' AND status = 'Success') > 0))
SELECT 'peers' AS row_set, nickname AS row_key, 'accepted' AS verdict FROM peers
UNION ALL
SELECT 'tasks', title, if(max_xp < 0, 'broken_rule', 'accepted') FROM tasks
UNION ALL
SELECT 'checks', check_id::VARCHAR, verdict FROM judged_checks
UNION ALL
SELECT stage, event_id::VARCHAR, coalesce(fault, CASE
    WHEN stage <> 'xp' THEN 'accepted'
    WHEN check_id IS NULL THEN 'unknown_check'
    WHEN max_xp >= 0 AND xp_amount > max_xp THEN 'above_maximum'
    WHEN check_id NOT IN (FROM passed) THEN 'not_passed'
    ELSE 'accepted' END)
FROM screened LEFT JOIN kept_checks USING (check_id) LEFT JOIN tasks ON title = task
UNION ALL
SELECT kind, link_id::VARCHAR,
       if(peer1 IS NOT NULL AND peer1 NOT IN (SELECT nickname FROM peers)
          OR peer2 IS NOT NULL AND peer2 NOT IN (SELECT nickname FROM peers), 'orphan', 'accepted')
FROM peer_links WHERE kind IN ('friend', 'recommendation', 'points')
UNION ALL
SELECT 'time_tracking', record_id::VARCHAR, CASE
    WHEN direction NOT IN (1, 2) THEN 'broken_rule'
    WHEN peer IS NOT NULL AND peer NOT IN (SELECT nickname FROM peers) THEN 'orphan'
    ELSE 'accepted' END
FROM time_tracking
