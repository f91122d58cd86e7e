WITH daily AS (
    SELECT peer, visit_date, count(*) AS exits FROM time_tracking
    WHERE peer IS NOT NULL AND direction = 2
      AND visit_date BETWEEN DATE '2023-03-02' AND DATE '2023-03-11' GROUP BY ALL),
counts(reading, peer, exit_count) AS (
    SELECT 'code', peer, sum(exits)::BIGINT FROM daily GROUP BY peer
    UNION ALL SELECT 'spec', peer, sum(exits - 1)::BIGINT FROM daily GROUP BY peer)
SELECT * FROM counts WHERE exit_count > 1
