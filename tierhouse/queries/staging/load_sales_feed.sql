SELECT *
FROM (FROM stg_sales UNION ALL SELECT * EXCLUDE (file_path, modified_at, line_no) FROM good_sales)
WHERE loaded_at >= TIMESTAMP '2024-03-04'
