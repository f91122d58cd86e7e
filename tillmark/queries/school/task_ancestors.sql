-- Every task with itself, at 0 steps, and with each task above it.
WITH RECURSIVE climb AS (
    SELECT title AS task, title AS ancestor, parent_task, 0 AS steps, [title] AS seen FROM tasks
    UNION ALL
    SELECT task, t.title, t.parent_task, steps + 1, list_append(seen, t.title)
    FROM climb c JOIN tasks t ON t.title = c.parent_task WHERE NOT list_contains(seen, t.title))
SELECT task, ancestor, steps, coalesce(list_contains(seen, parent_task), false) AS closes_cycle
FROM climb
