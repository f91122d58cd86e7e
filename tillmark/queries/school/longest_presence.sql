-- uses: stream_campus_presence
SELECT peer, presence_secs FROM stream_campus_presence
WHERE visit_date = DATE '2023-03-11' AND entries = exits ORDER BY presence_secs DESC, peer LIMIT 1
