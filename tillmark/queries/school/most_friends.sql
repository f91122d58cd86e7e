-- uses: friendships
WITH counts(reading, peer, friends_count) AS (
    SELECT 'code', nickname,
           (SELECT count(peer2) FROM peer_links WHERE kind = 'friend' AND peer1 = nickname)
    FROM peers
    UNION ALL
    SELECT 'spec', nickname, (SELECT count(*)
        FROM friendships WHERE peer = nickname AND friend <> peer)
    FROM peers)
SELECT reading,
       (row_number() OVER (PARTITION BY reading ORDER BY friends_count DESC, peer))::INT AS place,
       peer, friends_count
FROM counts QUALIFY place <= 3
