-- uses: timed_swipes
SELECT peer, visit_secs FROM timed_swipes
WHERE visit_date = DATE '2023-03-11' AND direction = 1 ORDER BY visit_secs DESC, peer LIMIT 1
