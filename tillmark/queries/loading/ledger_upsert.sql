WITH kept AS (
    SELECT peer1 AS checking_peer, peer2 AS checked_peer, min(link_id) AS link_id,
           sum(coalesce(points_amount, 0)) AS amount
    FROM peer_links WHERE kind = 'points' AND peer1 IS NOT NULL AND peer2 IS NOT NULL GROUP BY ALL),
started AS (
    SELECT checking_peer, peer AS checked_peer, count(*) AS starts, min(event_id) AS first_event
    FROM check_events JOIN checks USING (check_id)
    WHERE stage = 'p2p' AND status = 'Start' AND checking_peer IS NOT NULL AND peer IS NOT NULL
    GROUP BY ALL)
SELECT checking_peer, checked_peer,
       coalesce(kept.link_id, (SELECT coalesce(max(link_id), 0) FROM peer_links)
           + row_number() OVER (PARTITION BY kept.link_id ORDER BY first_event)) AS link_id,
       (coalesce(amount, 0) + coalesce(starts, 0))::BIGINT AS points_amount,
       CASE WHEN amount IS NULL THEN 'inserted' WHEN starts IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action
FROM kept FULL JOIN started USING (checking_peer, checked_peer)
