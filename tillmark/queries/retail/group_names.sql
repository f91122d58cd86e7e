SELECT group_id, min(group_name) AS group_name FROM product_grid GROUP BY group_id
