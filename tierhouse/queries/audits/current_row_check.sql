SELECT
    table_name,
    business_id,
    count(*) AS current_rows,
    min(surrogate_key) AS first_key,
    max(surrogate_key) AS last_key
FROM silver_rows
WHERE current_flag_status = 'True' AND business_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
