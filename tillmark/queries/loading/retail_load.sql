-- uses: card_verdicts, transaction_verdicts, price_and_line_verdicts
SELECT line_id, feed, verdict FROM card_verdicts
UNION ALL SELECT line_id, feed, verdict FROM transaction_verdicts WHERE with_cards
UNION ALL SELECT line_id, feed, verdict FROM price_and_line_verdicts
