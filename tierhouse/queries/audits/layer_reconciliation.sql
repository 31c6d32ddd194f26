WITH layers AS (
    SELECT 'staging' AS layer, transaction_id, quantity FROM sale_snapshots WHERE age = 1
    UNION ALL
    SELECT 'bronze', transaction_id, quantity FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM sales_bronze)
    UNION ALL
    SELECT 'silver', transaction_id, quantity FROM sales_scd WHERE current_flag_status = 'True'
)
SELECT
    transaction_id,
    count(*) FILTER (layer = 'staging') AS staging_rows,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    CAST(coalesce(sum(quantity) FILTER (layer = 'staging'), 0) AS BIGINT) AS staging_quantity,
    CAST(coalesce(sum(quantity) FILTER (layer = 'bronze'), 0) AS BIGINT) AS bronze_quantity,
    CAST(coalesce(sum(quantity) FILTER (layer = 'silver'), 0) AS BIGINT) AS silver_quantity
FROM layers
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING (staging_rows, staging_quantity) <> (bronze_rows, bronze_quantity)
    OR (staging_rows, staging_quantity) <> (silver_rows, silver_quantity)
