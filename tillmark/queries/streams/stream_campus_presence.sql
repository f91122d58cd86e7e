-- uses: timed_swipes
SELECT peer, visit_date,
       count(*) FILTER (direction = 1) AS entries, count(*) FILTER (direction = 2) AS exits,
       CASE WHEN entries = exits THEN
           sum(visit_secs) FILTER (direction = 2) - sum(visit_secs) FILTER (direction = 1)
       END::BIGINT AS presence_secs,
       bool_or(direction = 1 AND next_direction IS NULL) AS still_inside
FROM timed_swipes GROUP BY peer, visit_date
