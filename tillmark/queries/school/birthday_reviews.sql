-- uses: review_outcomes
WITH on_birthday AS (
    SELECT * FROM review_outcomes JOIN peers
      ON nickname = peer AND month(birthday) = month(check_date)
          AND day(birthday) = day(check_date)),
counts(reading, good, bad) AS (
    SELECT 'code', count(DISTINCT peer) FILTER (status = 'Success'),
           count(DISTINCT peer) FILTER (status = 'Failure')
    FROM on_birthday JOIN check_events USING (check_id) WHERE stage = 'p2p'
    UNION ALL
    SELECT 'spec', count(DISTINCT peer) FILTER (outcome = 'passed'),
           count(DISTINCT peer) FILTER (outcome = 'failed')
    FROM on_birthday)
SELECT reading, (100 * good // everyone)::INT AS successful,
       (100 * bad // everyone)::INT AS unsuccessful
FROM counts, (SELECT nullif(count(*), 0) AS everyone FROM peers)
