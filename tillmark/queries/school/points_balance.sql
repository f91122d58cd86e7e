WITH moves AS (
    SELECT unnest([peer1, peer2]) AS peer, unnest([points_amount, -points_amount]) AS amount
    FROM peer_links WHERE kind = 'points' AND peer1 IS NOT NULL AND peer2 IS NOT NULL)
SELECT peer, sum(coalesce(amount, 0))::BIGINT AS points_change FROM moves GROUP BY peer
