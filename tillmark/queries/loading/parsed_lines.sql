-- Every line with its fault, if any. Sound lines have their fields in f, as text ready to be cast.
WITH layouts(feed, separator, kinds) AS (
    VALUES ('cards', chr(9), ['long', 'long', 'text', 'text', 'text', 'text']),
           ('store_prices', chr(9), ['long', 'long', 'amount', 'amount']),
           ('card_transactions', chr(9), ['long', 'long', 'amount', 'timestamp', 'long']),
           ('receipt_lines', chr(9), ['long', 'long', 'amount', 'amount', 'amount', 'amount']),
           ('peers', ' ', ['text', 'date']),
           ('peer_links', ' ', ['long', 'text', 'text', 'text', 'long']),
           ('time_tracking', ' ', ['long', 'text', 'date', 'clock', 'int']),
           ('p2p_calls', ' ', ['text', 'text', 'text', 'status', 'date', 'clock']),
           ('autotest_calls', ' ', ['text', 'text', 'status', 'clock'])),
pieces AS (
    SELECT *, string_split(line_text, separator) AS texts
    FROM import_lines LEFT JOIN layouts USING (feed)),
cells AS (
    SELECT line_id, generate_subscripts(kinds, 1) AS place, unnest(kinds) AS kind, unnest(texts)
        AS t
    FROM pieces WHERE len(texts) = len(kinds)),
cleaned AS (
    SELECT line_id, place, t, CASE
        WHEN t = '\N' THEN NULL
        WHEN kind = 'text' OR (kind = 'status' AND t IN ('Start', 'Success', 'Failure')) THEN t
        WHEN kind = 'long' AND regexp_full_match(t, '-?\d+') THEN try_cast(t AS BIGINT)::TEXT
        WHEN kind = 'int' AND regexp_full_match(t, '-?\d+') THEN try_cast(t AS INT)::TEXT
        WHEN kind = 'amount' AND regexp_full_match(t, '-?\d+(\.\d+)?')
            THEN try_cast(try_cast(t AS DECIMAL(38, 6)) AS DECIMAL(18, 6))::TEXT
        WHEN kind = 'clock' AND regexp_full_match(t, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(try_cast(t AS TIME))::INT::TEXT
        WHEN regexp_matches(t, '^0000|0000 ') THEN NULL
        WHEN kind = 'date' AND regexp_full_match(t, '\d{4}-\d\d-\d\d')
            THEN try_cast(t AS DATE)::TEXT
        WHEN kind <> 'timestamp' OR NOT regexp_full_match(t, '.{10} \d\d?:[0-5]\d:[0-5]\d')
            THEN NULL
        WHEN regexp_matches(t, '^\d\d\.\d\d\.\d{4}') THEN try_strptime(t, '%d.%m.%Y %H:%M:%S')::TEXT
        WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')::TEXT
        WHEN regexp_matches(t, '^\d{4}\.\d\d\.\d\d') THEN try_strptime(t, '%Y.%m.%d %H:%M:%S')::TEXT
        END AS clean
    FROM cells),
per_line AS (
    SELECT line_id, list(clean ORDER BY place) AS f,
           (min(place) FILTER (clean IS NULL AND t <> '\N'))::INT AS field_no
    FROM cleaned GROUP BY line_id)
SELECT line_id, file_name, feed,
       CASE WHEN kinds IS NULL THEN 'unknown_feed' WHEN f IS NULL THEN 'field_count'
            WHEN field_no IS NOT NULL THEN 'bad_value' END AS reason,
       field_no, CASE WHEN field_no IS NULL THEN f END AS f
FROM pieces LEFT JOIN per_line USING (line_id)
