WITH pairs AS (
    SELECT peer1, peer2, sum(coalesce(points_amount, 0))::BIGINT AS amount FROM peer_links
    WHERE kind = 'points' AND peer1 IS NOT NULL AND peer2 IS NOT NULL GROUP BY ALL)
SELECT own.peer1, own.peer2,
       CASE WHEN back.amount > own.amount THEN -own.amount ELSE own.amount END AS points_amount,
       own.amount - coalesce(back.amount, 0) AS points_net
FROM pairs own LEFT JOIN pairs back ON back.peer1 = own.peer2 AND back.peer2 = own.peer1
