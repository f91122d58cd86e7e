-- uses: loaded_cards, loaded_transactions
-- The purchases that count in each of three analyses: the previous, the current, and the next one,
-- which also sees the waiting feeds.
WITH analyses(analysis, cutoff, sees_feeds) AS (
    VALUES ('previous', TIMESTAMP '2022-02-28 12:00:00', false),
           ('current', TIMESTAMP '2022-08-31 12:00:00', false),
           ('next', TIMESTAMP '2022-10-01 00:00:00', true))
SELECT analysis, sees_feeds, c.customer_id, t.* EXCLUDE (arrived),
       epoch_us(cutoff)::HUGEINT AS cutoff,
       epoch_us(t.transaction_datetime)::HUGEINT AS moment,
       (t.transaction_summ::DECIMAL(38, 6) * 1000000)::HUGEINT AS amount
FROM loaded_transactions t
JOIN loaded_cards c USING (customer_card_id)
JOIN analyses ON t.transaction_datetime <= cutoff AND (sees_feeds OR NOT (t.arrived OR c.arrived))
WHERE c.customer_id IS NOT NULL
