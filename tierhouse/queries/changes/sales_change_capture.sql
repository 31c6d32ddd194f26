WITH earlier AS (
    SELECT * EXCLUDE (loaded_at) FROM sales_bronze
),
later AS (
    SELECT * EXCLUDE (loaded_at)
    FROM stg_sales
    WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM sale_snapshots)
)
SELECT 'INSERT' AS change_action, * FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT 'DELETE', * FROM (FROM earlier EXCEPT ALL FROM later)
