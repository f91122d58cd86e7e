-- uses: ledger_upsert, review_call_outcomes
WITH moves(peer, opening, earned, paid) AS (
    SELECT checking_peer, points_amount, 0, 0 FROM ledger_upsert
    UNION ALL SELECT checked_peer, -points_amount, 0, 0 FROM ledger_upsert
    UNION ALL
    SELECT checking_peer, 0, 1, 0 FROM review_call_outcomes WHERE is_start AND verdict = 'accepted'
    UNION ALL SELECT peer, 0, 0, 1
    FROM review_call_outcomes WHERE is_start AND verdict = 'accepted')
SELECT peer, sum(opening)::BIGINT AS points_before, sum(earned)::BIGINT AS points_earned,
       sum(paid)::BIGINT AS points_paid, sum(opening + earned - paid)::BIGINT AS points_after
FROM moves GROUP BY peer
