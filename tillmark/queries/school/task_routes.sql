-- uses: review_outcomes
-- Every peer walks back from every goal on their own.
WITH RECURSIVE passes AS (
    SELECT nickname AS peer, coalesce(list(task) FILTER (outcome = 'passed'), []) AS passed
    FROM peers LEFT JOIN review_outcomes ON peer = nickname GROUP BY nickname),
walked AS (
    SELECT peer, passed, title AS goal, [title] AS visited, coalesce(max_xp, 0) AS xp, parent_task
    FROM passes, tasks goals
    WHERE NOT list_contains(passed, title)
      AND NOT EXISTS (FROM tasks child WHERE child.parent_task = goals.title)
    UNION ALL
    SELECT peer, passed, goal, [title] || visited, xp + coalesce(max_xp, 0), tasks.parent_task
    FROM walked JOIN tasks ON title = walked.parent_task
    WHERE NOT list_contains(passed, title) AND NOT list_contains(visited, title))
SELECT peer, goal, visited[1] AS next_task, len(visited)::INT AS task_count,
       array_to_string(visited, ' > ') AS route, xp AS route_xp,
       parent_task IS NOT NULL AND NOT list_contains(passed, parent_task) AS blocked
FROM walked QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY peer, goal)
