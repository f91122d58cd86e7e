SELECT t.transaction_id, CASE
           WHEN count(l.transaction_id) = 0 THEN 'no_lines'
           WHEN transaction_summ IS NULL OR bool_or(sku_summ IS NULL) THEN 'missing_amount'
           WHEN transaction_summ <> sum(sku_summ) THEN 'mismatch' END AS problem,
       transaction_summ, count(l.transaction_id) AS line_count,
       sum(sku_summ)::DECIMAL(28, 6) AS lines_summ
FROM card_transactions t LEFT JOIN receipt_lines l ON l.transaction_id = t.transaction_id
GROUP BY t.transaction_id, transaction_summ HAVING problem IS NOT NULL
