SELECT
    table_name,
    loaded_at,
    id AS key_value,
    count(*) AS row_count,
    count(DISTINCT business_row) AS distinct_rows
FROM staged_rows
GROUP BY table_name, loaded_at, id
HAVING count(*) > 1 OR id IS NULL
