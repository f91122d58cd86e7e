WITH logs AS (
    SELECT check_id,
           min(event_secs) FILTER (stage = 'p2p' AND status = 'Start') AS start_secs,
           max(event_secs) FILTER (stage = 'p2p' AND status IN ('Success', 'Failure')) AS end_secs,
           list(status) FILTER (stage = 'p2p') AS review,
           list(status) FILTER (stage = 'autotest') AS autotest
    FROM check_events GROUP BY check_id)
SELECT check_id, peer, task, check_date, start_secs, end_secs,
       CASE WHEN list_contains(review, 'Failure') THEN 'Failure'
            WHEN list_contains(review, 'Success') THEN 'Success'
            WHEN list_contains(review, 'Start') THEN 'Start' END AS p2p_state,
       CASE WHEN list_contains(autotest, 'Failure') THEN 'Failure'
            WHEN list_contains(autotest, 'Success') THEN 'Success'
            WHEN list_contains(autotest, 'Start') THEN 'Start' END AS autotest_state,
       CASE WHEN p2p_state = 'Failure' OR autotest_state = 'Failure' THEN 'failed'
            WHEN p2p_state = 'Success' AND autotest_state IS DISTINCT FROM 'Start' THEN 'passed'
            ELSE 'pending' END AS outcome
FROM checks LEFT JOIN logs USING (check_id)
