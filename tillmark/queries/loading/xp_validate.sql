-- uses: review_outcomes
SELECT e.event_id, e.check_id, e.xp_amount, CASE
    WHEN o.check_id IS NULL THEN 'unknown_check'
    WHEN xp_amount < 0 THEN 'negative'
    WHEN xp_amount > max_xp THEN 'above_maximum'
    WHEN outcome <> 'passed' THEN 'not_passed'
    ELSE 'accepted' END AS verdict
FROM check_events e
LEFT JOIN review_outcomes o ON o.check_id = e.check_id
LEFT JOIN tasks ON title = task
WHERE stage = 'xp'
