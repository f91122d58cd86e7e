SELECT *, lead(direction) OVER in_time AS next_direction, lead(visit_secs) OVER in_time AS next_secs
FROM time_tracking
WHERE peer IS NOT NULL AND visit_date IS NOT NULL AND visit_secs IS NOT NULL AND direction IN (1, 2)
WINDOW in_time AS (PARTITION BY peer, visit_date ORDER BY visit_secs, record_id)
