-- uses: group_indexes
SELECT * EXCLUDE (reading) FROM group_indexes WHERE reading = 'spec'
