SELECT *
FROM (FROM stg_stores UNION ALL FROM good_stores)
WHERE loaded_at >= TIMESTAMP '2024-03-04'
