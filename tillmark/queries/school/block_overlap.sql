WITH started AS (
    SELECT EXISTS (FROM checks WHERE peer = nickname AND regexp_matches(task, '^DB[0-9]')) AS one,
           EXISTS (FROM checks WHERE peer = nickname AND regexp_matches(task, '^NET[0-9]')) AS two
    FROM peers)
SELECT (100 * count(*) FILTER (one AND NOT two) // nullif(count(*), 0))::INT AS started_block1,
       (100 * count(*) FILTER (two AND NOT one) // nullif(count(*), 0))::INT AS started_block2,
       (100 * count(*) FILTER (one AND two) // nullif(count(*), 0))::INT AS started_both_blocks,
       (100 * count(*) FILTER (NOT (one OR two)) // nullif(count(*), 0))::INT
           AS didnt_start_any_block
FROM started
