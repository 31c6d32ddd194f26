-- New keys are one valid choice: any unique ones above the old keys are right.
SELECT
    (SELECT coalesce(max(surrogate_key), 0) FROM sales_scd) + row_number() OVER () AS surrogate_key,
    transaction_id,
    p.latest_key AS product_surrogate_key,
    c.latest_key AS customer_surrogate_key,
    t.latest_key AS store_surrogate_key,
    t_date,
    quantity,
    first_day + INTERVAL 15 HOUR AS start_time,
    TIMESTAMP '9999-12-31' AS end_time,
    'True' AS current_flag_status
FROM (SELECT * EXCLUDE (load_day, age), min(load_day) AS first_day FROM sale_snapshots GROUP BY ALL)
ANTI JOIN sales_scd USING (transaction_id)
JOIN latest_keys c ON c.table_name = 'customers' AND c.business_id = customer_id
JOIN latest_keys p ON p.table_name = 'products' AND p.business_id = product_id
JOIN latest_keys t ON t.table_name = 'stores' AND t.business_id = store_id
WHERE transaction_id IS NOT NULL
