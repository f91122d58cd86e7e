-- uses: timed_swipes
SELECT peer, sum(next_secs::BIGINT - visit_secs)::BIGINT AS absence_secs FROM timed_swipes
WHERE visit_date = DATE '2023-03-10' AND direction = 2 AND next_direction = 1
GROUP BY peer HAVING absence_secs > 600
