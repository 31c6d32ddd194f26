WITH grid AS (
    SELECT unnest(['customers', 'products', 'sales', 'stores', 'dimdates']) AS table_name, load_day
    FROM (SELECT DISTINCT CAST(loaded_at AS DATE) AS load_day FROM staged_rows)
)
SELECT
    g.table_name,
    load_day,
    count(DISTINCT loaded_at) AS loads,
    count(loaded_at) AS row_count,
    count(DISTINCT business_row) AS distinct_rows,
    count(loaded_at) - count(id) AS null_id_rows,
    CAST(
        load_day - CAST(max(max(loaded_at)) OVER (PARTITION BY g.table_name ORDER BY load_day) AS DATE)
        AS INTEGER
    ) AS days_stale
FROM grid g LEFT JOIN staged_rows s ON s.table_name = g.table_name AND CAST(loaded_at AS DATE) = load_day
GROUP BY g.table_name, load_day
