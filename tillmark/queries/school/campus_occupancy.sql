-- uses: timed_swipes
WITH stays AS (
    SELECT * FROM timed_swipes
    WHERE direction = 1 AND next_direction = 2 AND next_secs > visit_secs),
crowds AS (
    SELECT *, (SELECT count(*) FROM stays o WHERE o.visit_date = s.visit_date
                  AND o.visit_secs <= s.visit_secs AND s.visit_secs < o.next_secs) AS present
    FROM stays s)
SELECT visit_date, count(DISTINCT peer) AS visitors,
       sum(next_secs::BIGINT - visit_secs)::BIGINT AS presence_secs, max(present) AS peak_present,
       first(visit_secs ORDER BY present DESC, visit_secs) AS peak_secs
FROM crowds GROUP BY visit_date
