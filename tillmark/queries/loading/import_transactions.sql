-- uses: transaction_verdicts
SELECT * EXCLUDE (with_cards, feed) FROM transaction_verdicts WHERE NOT with_cards
