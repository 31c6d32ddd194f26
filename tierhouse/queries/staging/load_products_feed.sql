SELECT *
FROM (FROM stg_products UNION ALL FROM good_products)
WHERE loaded_at >= TIMESTAMP '2024-03-04'
