SELECT *
FROM (FROM stg_dimdates UNION ALL FROM good_dimdates)
WHERE loaded_at >= TIMESTAMP '2024-03-04'
