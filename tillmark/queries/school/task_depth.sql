-- uses: task_ancestors
SELECT task, CASE WHEN NOT bool_or(closes_cycle) THEN max(steps) END AS prev_count
FROM task_ancestors GROUP BY task
