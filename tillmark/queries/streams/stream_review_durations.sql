WITH counted AS (
    SELECT *, check_date + to_seconds(event_secs) AS moment
    FROM check_events JOIN checks USING (check_id)
    WHERE stage = 'p2p' AND status IN ('Start', 'Success', 'Failure') AND moment IS NOT NULL)
SELECT check_id,
       first(checking_peer ORDER BY moment, event_id) FILTER (status = 'Start') AS checking_peer,
       min(event_secs) FILTER (status = 'Start') AS start_secs,
       max(event_secs) FILTER (status <> 'Start') AS end_secs,
       end_secs::BIGINT - start_secs + if(end_secs < start_secs, 86400, 0) AS duration_secs,
       CASE WHEN start_secs IS NULL THEN 'no_start'
            WHEN end_secs IS NOT NULL THEN 'finished'
            WHEN min(moment) + INTERVAL 3600 SECOND < max(latest) THEN 'overdue'
            ELSE 'open' END AS review_state
FROM (SELECT *, max(moment) OVER () AS latest FROM counted) GROUP BY check_id
