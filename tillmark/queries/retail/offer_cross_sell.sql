-- uses: cross_sell_by_reading
SELECT * EXCLUDE (reading) FROM cross_sell_by_reading WHERE reading = 'code'
