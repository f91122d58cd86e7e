-- uses: profiles_by_analysis
SELECT CASE WHEN was.customer_id IS NULL THEN -1 ELSE coalesce(was.customer_segment, 0) END
           AS from_segment,
       coalesce(now.customer_segment, 0) AS to_segment,
       count(*) AS customer_count
FROM profiles_by_analysis now
LEFT JOIN profiles_by_analysis was ON was.customer_id = now.customer_id
    AND was.analysis = 'previous'
WHERE now.analysis = 'current'
GROUP BY ALL
