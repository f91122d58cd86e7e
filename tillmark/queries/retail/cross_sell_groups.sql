-- uses: favourite_groups
SELECT * EXCLUDE (reading, step_up) FROM favourite_groups WHERE reading = 'code'
