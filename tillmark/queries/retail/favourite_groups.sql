-- uses: pair_measures, customer_primary_store
SELECT reading, customer_id, group_id,
       (row_number() OVER (PARTITION BY reading, customer_id ORDER BY affinity DESC, group_id))::INT
           AS group_rank,
       s.customer_primary_store, step_up
FROM pair_measures JOIN customer_primary_store s USING (customer_id)
WHERE idle * n <= 3 * cycle_length AND 2 * deviation < cycle_length * (n - 1)
QUALIFY group_rank <= 5
