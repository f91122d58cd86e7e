-- uses: xp_validate
SELECT * FROM xp_validate
