SELECT check_date, task, count(*) AS check_count
FROM checks WHERE check_date IS NOT NULL AND task IS NOT NULL GROUP BY check_date, task
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY check_date)
