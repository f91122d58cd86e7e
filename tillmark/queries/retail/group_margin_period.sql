-- uses: periods_view, purchase_history
SELECT p.customer_id, p.group_id,
       (sum(group_summ_paid)::DECIMAL(36, 12) - sum(group_cost))::DECIMAL(30, 12) AS group_margin
FROM periods_view p LEFT JOIN purchase_history h
  ON h.customer_id = p.customer_id AND h.group_id = p.group_id
 AND h.transaction_datetime >= TIMESTAMP '2022-02-12 12:00:00'
GROUP BY ALL
