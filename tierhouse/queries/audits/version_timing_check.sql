WITH links AS (
    SELECT
        surrogate_key,
        transaction_id,
        t_date,
        unnest(['customers', 'products', 'stores']) AS dim_name,
        unnest([customer_surrogate_key, product_surrogate_key, store_surrogate_key]) AS version_key
    FROM sales_scd
    WHERE current_flag_status = 'True'
)
SELECT links.*, if(start_time >= t_date + 1, 'not_yet_valid', 'no_longer_valid') AS problem
FROM links JOIN silver_rows v ON v.table_name = dim_name AND v.surrogate_key = version_key
WHERE start_time >= t_date + 1 OR end_time <= t_date
