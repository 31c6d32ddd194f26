WITH moves AS (
    SELECT table_name, surrogate_key AS old_key, latest_key
    FROM silver_rows JOIN latest_keys USING (table_name, business_id)
    WHERE current_flag_status <> 'True'
)
SELECT
    s.* REPLACE (
        coalesce(p.latest_key, product_surrogate_key) AS product_surrogate_key,
        coalesce(c.latest_key, customer_surrogate_key) AS customer_surrogate_key,
        coalesce(t.latest_key, store_surrogate_key) AS store_surrogate_key
    ),
    CAST(list_count([p.latest_key, c.latest_key, t.latest_key]) AS INTEGER) AS keys_replaced
FROM sales_scd s
LEFT JOIN moves c
    ON current_flag_status = 'True' AND c.table_name = 'customers' AND c.old_key = customer_surrogate_key
LEFT JOIN moves p
    ON current_flag_status = 'True' AND p.table_name = 'products' AND p.old_key = product_surrogate_key
LEFT JOIN moves t
    ON current_flag_status = 'True' AND t.table_name = 'stores' AND t.old_key = store_surrogate_key
