WITH best AS (
    SELECT peer, task, max(xp_amount) AS xp FROM checks JOIN check_events USING (check_id)
    WHERE stage = 'xp' AND xp_amount IS NOT NULL AND peer IS NOT NULL GROUP BY ALL)
SELECT peer, sum(xp)::BIGINT AS xp FROM best GROUP BY peer
