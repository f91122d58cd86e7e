-- uses: review_outcomes
WITH block AS (SELECT title FROM tasks WHERE regexp_matches(title, '^K[0-9]+_')),
first_passes AS (
    SELECT peer, task, min(check_date) AS passed_on FROM review_outcomes JOIN block ON title = task
    WHERE outcome = 'passed' AND peer IS NOT NULL AND check_date IS NOT NULL GROUP BY ALL)
SELECT peer, max(passed_on) AS completed_on FROM first_passes
GROUP BY peer HAVING count(*) = (SELECT count(*) FROM block)
