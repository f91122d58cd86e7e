-- uses: review_outcomes
SELECT o.*, coalesce(outcome = 'passed' AND max_xp > 0 AND 80 * max_xp::HUGEINT <= 100 * (
    SELECT max(xp_amount)::HUGEINT
    FROM check_events e WHERE e.check_id = o.check_id AND stage = 'xp'),
    false) AS good
FROM review_outcomes o JOIN tasks ON title = task
WHERE outcome <> 'pending' AND check_date IS NOT NULL
