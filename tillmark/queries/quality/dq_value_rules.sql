SELECT 'tasks' AS table_name, title AS row_key, 'negative_max_xp' AS rule
FROM tasks WHERE max_xp < 0
UNION ALL SELECT 'tasks', title, 'several_roots' FROM tasks
WHERE parent_task IS NULL AND (SELECT count(*) FROM tasks WHERE parent_task IS NULL) > 1
UNION ALL SELECT 'check_events', event_id::TEXT, 'negative_xp' FROM check_events WHERE xp_amount < 0
UNION ALL SELECT 'check_events', event_id::TEXT, 'bad_status' FROM check_events
WHERE status NOT IN ('Start', 'Success', 'Failure')
UNION ALL SELECT 'time_tracking', record_id::TEXT, 'bad_direction' FROM time_tracking
WHERE direction NOT IN (1, 2)
