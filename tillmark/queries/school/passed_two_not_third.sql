-- uses: review_outcomes
WITH passed_two AS (
    SELECT nickname AS peer FROM peers
    INTERSECT SELECT peer FROM review_outcomes WHERE task = 'K2_text+' AND outcome = 'passed'
    INTERSECT SELECT peer FROM review_outcomes WHERE task = 'K3_ledger' AND outcome = 'passed'),
third AS (SELECT * FROM review_outcomes WHERE task = 'K4_grids' AND peer IS NOT NULL)
SELECT 'code' AS reading, peer FROM passed_two
WHERE peer IN (SELECT peer FROM third WHERE outcome = 'failed') OR peer NOT IN (SELECT peer
    FROM third)
UNION ALL
SELECT 'spec', peer FROM passed_two WHERE peer NOT IN (SELECT peer
    FROM third WHERE outcome = 'passed')
