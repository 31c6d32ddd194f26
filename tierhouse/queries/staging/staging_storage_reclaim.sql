WITH runs AS (
    SELECT DATE '2024-03-09' + n::INTEGER AS run_date, n = 0 AS is_first FROM range(3) AS days(n)
),
feeds AS (
    SELECT unnest(['customers', 'products', 'sales', 'stores', 'dimdates']) AS table_name
)
SELECT
    run_date,
    table_name,
    count(*) FILTER (loaded_at < run_date - 7 AND (is_first OR loaded_at >= run_date - 8)) AS expired_rows,
    count(*) FILTER (loaded_at >= run_date - 7) AS kept_rows,
    kept_rows AS stored_rows,
    min(loaded_at) FILTER (loaded_at >= run_date - 7) AS oldest_load
FROM runs CROSS JOIN feeds LEFT JOIN staged_rows USING (table_name)
GROUP BY run_date, table_name
