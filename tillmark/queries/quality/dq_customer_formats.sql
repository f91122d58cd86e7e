WITH details AS (
    SELECT customer_id, unnest(['name', 'surname', 'email', 'phone']) AS rule,
           unnest([customer_name, customer_surname, customer_primary_email, customer_primary_phone])
               AS detail
    FROM cards WHERE customer_id IS NOT NULL)
SELECT DISTINCT customer_id, rule FROM details
WHERE NOT CASE rule
    WHEN 'email' THEN regexp_full_match(detail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
    WHEN 'phone' THEN regexp_full_match(detail, '\+7[0-9]{10}')
    ELSE regexp_full_match(detail, '[A-ZА-ЯЁ][a-zа-яё -]*') END
