-- uses: rounded_targets, reward_group_spec
SELECT * EXCLUDE (method) FROM rounded_targets JOIN reward_group_spec USING (customer_id)
WHERE method = 'period_spec'
