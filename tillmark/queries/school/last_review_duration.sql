WITH newest AS (
    SELECT check_id, event_secs::BIGINT - (
        SELECT min(s.event_secs) FROM check_events s
        WHERE s.check_id = e.check_id AND s.stage = 'p2p' AND s.status = 'Start') AS elapsed
    FROM check_events e
    WHERE stage = 'p2p' AND status IN ('Success', 'Failure') AND check_id IS NOT NULL
    ORDER BY event_id DESC LIMIT 1)
SELECT check_id, elapsed + CASE WHEN elapsed < 0 THEN 86400 ELSE 0 END AS duration_secs FROM newest
