-- uses: rounded_targets, reward_group
SELECT * EXCLUDE (method) FROM rounded_targets JOIN reward_group USING (customer_id)
WHERE method = 'period'
