-- uses: counted_lines
-- Rounding keeps order, so the smallest discount's steps are the smallest of the lines' steps.
SELECT customer_id, group_id,
       min(transaction_datetime) AS first_date, max(transaction_datetime) AS last_date,
       count(DISTINCT transaction_id) AS n,
       max(moment) - min(moment) + 86400000000 AS cycle_length,
       epoch_us(TIMESTAMP '2022-08-31 12:00:00') - max(moment) AS idle,
       count(DISTINCT transaction_id) FILTER (sku_discount > 0) AS discounted_purchases,
       min(cut / gross) FILTER (sku_discount > 0) AS min_discount,
       min(cut * 10000000000000000000 // gross) FILTER (sku_discount > 0) AS discount_order,
       bool_and(cut * 200 >= gross) FILTER (sku_discount > 0) AS discount_shows,
       min(20 * cut // gross - (20 * cut % gross < 0)::INT) FILTER (sku_discount > 0) * 5
           AS step_down,
       min(20 * cut // gross + (20 * cut % gross > 0)::INT) FILTER (sku_discount > 0) * 5 AS step_up
FROM counted_lines WHERE group_id IS NOT NULL GROUP BY customer_id, group_id
