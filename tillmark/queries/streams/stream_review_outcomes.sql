-- uses: review_outcomes
SELECT * FROM review_outcomes WHERE p2p_state IS NOT NULL OR autotest_state IS NOT NULL
