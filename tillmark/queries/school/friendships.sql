SELECT DISTINCT unnest([peer1, peer2]) AS peer, unnest([peer2, peer1]) AS friend
FROM peer_links WHERE kind = 'friend' AND peer1 IS NOT NULL AND peer2 IS NOT NULL
