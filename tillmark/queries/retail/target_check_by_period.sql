-- uses: period_totals
SELECT customer_id, spent * 115 / (amounts * 1e8) AS required_check_measure,
       spent_spec * 115 / (amounts_spec * 1e8) AS required_check_measure_spec
FROM period_totals
