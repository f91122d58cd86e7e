SELECT peer, count(direction) AS record_count FROM time_tracking
WHERE visit_date = DATE '2023-03-11' AND peer IS NOT NULL
GROUP BY peer HAVING record_count IN (1, 2)
