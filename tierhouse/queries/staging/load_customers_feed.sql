SELECT *
FROM (FROM stg_customers UNION ALL FROM good_customers)
WHERE loaded_at >= TIMESTAMP '2024-03-04'
