-- uses: graded_checks
WITH opening AS (
    SELECT check_date FROM graded_checks
    QUALIFY bool_and(good) OVER (PARTITION BY check_date ORDER BY end_secs NULLS LAST, check_id))
SELECT check_date, count(*) AS run_length FROM opening GROUP BY check_date HAVING count(*) >= 2
