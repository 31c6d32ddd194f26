WITH needed AS (
    SELECT DISTINCT
        unnest(['customers', 'products', 'stores']) AS table_name,
        unnest([customer_surrogate_key, product_surrogate_key, store_surrogate_key]) AS surrogate_key,
        'voided' AS spared
    FROM sales_scd
    WHERE start_time <= TIMESTAMP '2024-03-02 18:00:00'
),
judged AS (
    SELECT
        *,
        TIMESTAMP '2024-03-02' + to_hours(if(table_name = 'sales', 18, 12)) AS restore_point,
        CASE
            WHEN start_time > restore_point THEN coalesce(spared, 'removed')
            WHEN end_time > restore_point AND end_time <> TIMESTAMP '9999-12-31' THEN 'reopened'
            ELSE 'kept'
        END AS outcome
    FROM silver_rows LEFT JOIN needed USING (table_name, surrogate_key)
)
SELECT
    table_name,
    surrogate_key,
    business_id,
    start_time,
    CASE outcome WHEN 'voided' THEN start_time WHEN 'reopened' THEN TIMESTAMP '9999-12-31' ELSE end_time END
        AS end_time,
    CASE outcome WHEN 'voided' THEN 'False' WHEN 'reopened' THEN 'True' ELSE current_flag_status END
        AS current_flag_status,
    outcome
FROM judged
