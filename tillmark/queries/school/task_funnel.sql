-- uses: review_outcomes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY peer, task ORDER BY check_date, check_id) AS turn
    FROM review_outcomes WHERE check_date IS NOT NULL AND peer IN (SELECT nickname FROM peers)),
progress AS (
    SELECT peer, task, min(turn) FILTER (outcome = 'passed') AS attempts,
           min(check_date) FILTER (outcome = 'passed') - min(check_date) AS taken
    FROM numbered GROUP BY ALL),
ready AS (
    SELECT title, count(*) AS ready_peers
    FROM tasks CROSS JOIN peers
    LEFT JOIN progress own ON own.peer = nickname AND own.task = title
    LEFT JOIN progress parent ON parent.peer = nickname AND parent.task = parent_task
    WHERE own.peer IS NULL AND (parent_task IS NULL OR parent.attempts IS NOT NULL) GROUP BY title)
SELECT title AS task, coalesce(any_value(ready_peers), 0) AS ready_peers,
       count(peer) AS tried_peers, count(attempts) AS passed_peers, avg(attempts) AS mean_attempts,
       (list(taken ORDER BY taken NULLS LAST))[(9 * count(taken) + 9) // 10]::INT AS p90_days
FROM tasks LEFT JOIN ready USING (title) LEFT JOIN progress ON progress.task = title GROUP BY title
