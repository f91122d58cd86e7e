-- Transactions whose card has a holder. Time is in microseconds and money in millionths.
SELECT c.customer_id, t.*,
       epoch_us(t.transaction_datetime)::HUGEINT AS moment,
       (t.transaction_summ::DECIMAL(38, 6) * 1000000)::HUGEINT AS amount,
       t.transaction_datetime <= TIMESTAMP '2022-08-31 12:00:00' AS analysed
FROM card_transactions t JOIN cards c USING (customer_card_id)
WHERE c.customer_id IS NOT NULL
