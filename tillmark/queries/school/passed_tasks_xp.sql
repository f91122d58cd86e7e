-- uses: review_outcomes
SELECT event_id, peer, string_split(task, '_')[1] AS task, xp_amount AS xp
FROM review_outcomes JOIN check_events USING (check_id) WHERE stage = 'xp' AND outcome = 'passed'
