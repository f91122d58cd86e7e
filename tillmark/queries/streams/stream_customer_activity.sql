-- uses: held_purchases
SELECT customer_id, count(*) AS transaction_count,
       min(transaction_datetime) AS first_purchase, max(transaction_datetime) AS last_purchase,
       sum(amount) / (count(amount) * 1e6) AS customer_average_check,
       (max(moment) - min(moment)) / (count(*) * 864e8) AS customer_frequency
FROM held_purchases WHERE moment IS NOT NULL GROUP BY customer_id
