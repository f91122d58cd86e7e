-- uses: transaction_verdicts
SELECT *, false AS arrived FROM card_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (with_cards, feed, line_id, verdict), true AS arrived
FROM transaction_verdicts WHERE with_cards AND verdict = 'accepted'
