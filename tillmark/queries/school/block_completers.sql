-- uses: review_outcomes
SELECT check_id, peer, check_date FROM review_outcomes
WHERE outcome = 'passed'
  AND task = (SELECT max(title) FROM tasks WHERE regexp_matches(title, '^K[0-9]+_'))
