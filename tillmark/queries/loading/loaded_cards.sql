-- uses: card_verdicts
SELECT customer_card_id, customer_id, false AS arrived FROM cards
UNION ALL SELECT f[1]::BIGINT, f[2]::BIGINT, true FROM card_verdicts WHERE verdict = 'accepted'
