WITH timed AS (
    SELECT record_id, peer, direction, visit_date + to_seconds(visit_secs) AS moment
    FROM time_tracking WHERE direction IN (1, 2) AND peer IS NOT NULL AND moment IS NOT NULL),
paused AS (
    SELECT *, date_diff('second', lag(moment) OVER in_time, moment) AS pause,
           lag(direction) OVER in_time = 2 AND direction = 1 AND pause <= 28800 AS is_break
    FROM timed WINDOW in_time AS (PARTITION BY peer ORDER BY moment, record_id)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 28800) OVER (PARTITION BY peer ORDER BY moment, record_id)
        AS session_no
    FROM paused)
SELECT peer, min(moment) AS session_start, max(moment) AS session_end, count(*) AS swipes,
       count(*) FILTER (is_break) AS breaks,
       coalesce(sum(pause) FILTER (is_break), 0)::BIGINT AS away_secs
FROM numbered GROUP BY peer, session_no
