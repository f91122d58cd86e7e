SELECT transaction_store_id, transaction_datetime::DATE AS sales_date,
       count(DISTINCT t.transaction_id) AS purchases,
       count(DISTINCT t.transaction_id) FILTER (sku_discount > 0) AS discounted_purchases,
       count(l.transaction_id) AS receipt_lines,
       sum(sku_summ)::DECIMAL(28, 6) AS gross_summ, sum(sku_summ_paid)::DECIMAL(28, 6) AS paid_summ
FROM card_transactions t LEFT JOIN receipt_lines l ON l.transaction_id = t.transaction_id
GROUP BY ALL
