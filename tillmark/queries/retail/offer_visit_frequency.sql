-- uses: visit_targets, reward_group
SELECT * FROM visit_targets JOIN reward_group USING (customer_id)
