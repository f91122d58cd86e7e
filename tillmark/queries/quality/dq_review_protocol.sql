-- uses: open_reviews
WITH tallies AS (
    SELECT check_id,
           count(*) FILTER (stage = 'p2p' AND status = 'Start') AS review_starts,
           count(*) FILTER (stage = 'p2p' AND status IN ('Success', 'Failure')) AS review_ends,
           count(*) FILTER (stage = 'p2p' AND status = 'Success') AS review_passes,
           count(*) FILTER (stage = 'autotest' AND status = 'Start') AS test_starts,
           count(*) FILTER (stage = 'autotest' AND status IN ('Success', 'Failure')) AS test_ends
    FROM checks LEFT JOIN check_events USING (check_id) GROUP BY check_id)
SELECT check_id, 'p2p_starts' AS rule FROM tallies WHERE review_starts <> 1
UNION SELECT check_id, 'p2p_finishes' FROM tallies WHERE review_ends > 1
UNION SELECT check_id, 'autotest_starts' FROM tallies
WHERE test_starts > 1 OR (test_ends > 0 AND test_starts = 0)
UNION SELECT check_id, 'autotest_finishes' FROM tallies WHERE test_ends > 1
UNION SELECT check_id, 'autotest_without_pass' FROM tallies
WHERE (test_starts > 0 OR test_ends > 0) AND review_passes = 0
UNION SELECT a.check_id, 'open_twice'
FROM open_reviews a JOIN open_reviews b USING (peer, task, checking_peer)
WHERE a.check_id <> b.check_id
