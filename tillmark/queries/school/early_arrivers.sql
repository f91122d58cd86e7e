SELECT peer, count(*) AS entry_count FROM time_tracking
WHERE peer IS NOT NULL AND direction = 1 AND visit_secs < 63000 GROUP BY peer HAVING count(*) >= 3
