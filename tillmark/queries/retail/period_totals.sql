-- uses: held_purchases
WITH marked AS (
    SELECT *, transaction_datetime <= least(
               TIMESTAMP '2022-10-10 00:00:00',
               (SELECT max(transaction_datetime)::DATE::TIMESTAMP FROM card_transactions)) AS inside
    FROM held_purchases WHERE transaction_datetime >= TIMESTAMP '2020-10-10 00:00:00')
SELECT customer_id,
       sum(amount) FILTER (inside) AS spent, count(amount) FILTER (inside) AS amounts,
       sum(amount) FILTER (analysed) AS spent_spec, count(amount) FILTER (analysed) AS amounts_spec
FROM marked GROUP BY customer_id HAVING bool_or(inside)
