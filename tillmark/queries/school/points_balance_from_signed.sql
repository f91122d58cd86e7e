-- uses: points_balance
SELECT * FROM points_balance
