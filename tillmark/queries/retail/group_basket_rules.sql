-- uses: sold_products
WITH baskets AS (
    SELECT transaction_id, group_id, count(*) OVER (PARTITION BY group_id) AS with_group
    FROM sold_products GROUP BY transaction_id, group_id)
SELECT a.group_id, b.group_id AS other_group_id, count(*) AS basket_count,
       count(*) / a.with_group AS confidence,
       count(*) / a.with_group * (SELECT count(DISTINCT transaction_id) FROM baskets) / b.with_group
           AS lift
FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.group_id <> b.group_id
GROUP BY a.group_id, b.group_id, a.with_group, b.with_group
