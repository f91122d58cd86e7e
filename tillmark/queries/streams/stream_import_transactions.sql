-- uses: import_transactions
SELECT * EXCLUDE (line_id, verdict), line_id FROM import_transactions WHERE verdict = 'accepted'
