-- uses: ledger_upsert
SELECT checking_peer, checked_peer, points_amount FROM ledger_upsert
