-- uses: review_outcomes
WITH counts(reading, good, bad) AS (
    SELECT 'code', count(*) FILTER (status = 'Success'), count(*) FILTER (status = 'Failure')
    FROM check_events WHERE stage = 'autotest'
    UNION ALL
    SELECT 'spec', count(*) FILTER (outcome = 'passed'), count(*) FILTER (outcome = 'failed')
    FROM review_outcomes)
SELECT reading, (100 * good // nullif(good + bad, 0))::INT AS successful,
       (100 * bad // nullif(good + bad, 0))::INT AS unsuccessful
FROM counts
