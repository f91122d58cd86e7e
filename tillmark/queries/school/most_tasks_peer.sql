-- uses: review_outcomes
WITH passes AS (
    SELECT * FROM review_outcomes
    WHERE outcome = 'passed' AND peer IS NOT NULL AND task IS NOT NULL),
counts(reading, peer, completed_tasks_count) AS (
    SELECT 'code', peer, count(*) FROM passes GROUP BY peer
    UNION ALL SELECT 'spec', peer, count(DISTINCT task) FROM passes GROUP BY peer)
SELECT * FROM counts
QUALIFY row_number() OVER (PARTITION BY reading ORDER BY completed_tasks_count DESC, peer) = 1
