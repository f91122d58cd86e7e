-- uses: timed_swipes
WITH entries AS (
    SELECT DISTINCT peer, visit_date, visit_secs, birthday, unnest(['code', 'spec']) AS reading
    FROM timed_swipes JOIN peers ON nickname = peer WHERE direction = 1 AND birthday IS NOT NULL)
SELECT reading, monthname(birthday) AS birth_month, count(*) AS entry_count,
       (100 * count(*) FILTER (visit_secs < 43200) // count(*))::INT AS early_entries
FROM entries WHERE reading = 'spec' OR month(visit_date) = month(birthday) GROUP BY ALL
