-- uses: friendships
SELECT peer, peer2 AS recommended_peer, count(*) AS votes
FROM friendships JOIN peer_links ON kind = 'recommendation' AND peer1 = friend AND peer2 <> peer
GROUP BY peer, peer2 QUALIFY count(*) = max(count(*)) OVER (PARTITION BY peer)
