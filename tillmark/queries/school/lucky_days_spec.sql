-- uses: graded_checks
WITH placed AS (
    SELECT check_date, good,
           row_number() OVER (PARTITION BY check_date ORDER BY start_secs NULLS LAST, check_id)
               AS turn
    FROM graded_checks),
runs AS (
    SELECT check_date, turn - max(CASE WHEN good THEN 0 ELSE turn END)
               OVER (PARTITION BY check_date ORDER BY turn) AS since_bad
    FROM placed)
SELECT check_date, max(since_bad) AS run_length FROM runs GROUP BY check_date HAVING run_length >= 2
