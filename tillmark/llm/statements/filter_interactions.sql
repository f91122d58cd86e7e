WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS harmful, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
orderings(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orderings, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
),
fates AS (
    SELECT *, filter_order[step] AS letter,
           [contains(failed, filter_order[it]) FOR it IN range(1, 6)] AS fails,
           coalesce(list_position(fails, true), 6) AS fatal_step
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orderings, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       sum(if(fatal_step > step, n, 0))::BIGINT AS kept,
       sum(if(fatal_step = step, n, 0))::BIGINT AS removed,
       sum(if(fatal_step < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(fatal_step = step AND good, n, 0))::BIGINT AS good_lost,
       sum(if(fatal_step = step AND harmful, n, 0))::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
