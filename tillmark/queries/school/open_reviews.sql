SELECT DISTINCT check_id, peer, task, checking_peer
FROM checks c JOIN check_events USING (check_id)
WHERE stage = 'p2p' AND status = 'Start' AND NOT EXISTS (
    FROM check_events e
    WHERE e.check_id = c.check_id AND e.stage = 'p2p' AND e.status IN ('Success', 'Failure'))
