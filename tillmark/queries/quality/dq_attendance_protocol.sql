SELECT peer, visit_date,
       count(*) FILTER (direction = 1) AS entries, count(*) FILTER (direction = 2) AS exits
FROM time_tracking WHERE peer IS NOT NULL AND visit_date IS NOT NULL
GROUP BY peer, visit_date HAVING entries <> exits
