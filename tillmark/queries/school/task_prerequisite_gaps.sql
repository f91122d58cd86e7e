-- uses: task_ancestors, review_outcomes
WITH attempts AS (
    SELECT peer, task, min(check_date) AS first_date FROM checks
    WHERE peer IS NOT NULL AND check_date IS NOT NULL GROUP BY ALL)
SELECT peer, task, first_date, count(*) AS missing_count, arg_min(ancestor, steps)
    AS nearest_missing
FROM attempts a JOIN task_ancestors USING (task)
WHERE steps > 0 AND NOT EXISTS (
    FROM review_outcomes o
    WHERE o.peer = a.peer AND o.task = ancestor AND outcome = 'passed' AND check_date <= first_date)
GROUP BY ALL
