-- uses: total_xp
SELECT * FROM total_xp ORDER BY xp DESC, peer LIMIT 1
