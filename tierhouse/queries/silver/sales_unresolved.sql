WITH standings AS (
    SELECT table_name, business_id, if(bool_or(current_flag_status = 'True'), 'current', 'closed') AS status
    FROM silver_rows
    GROUP BY ALL
)
SELECT
    s.* EXCLUDE (load_day, age),
    if(customer_id IS NULL, 'null', coalesce(c.status, 'unknown')) AS customer_status,
    if(product_id IS NULL, 'null', coalesce(p.status, 'unknown')) AS product_status,
    if(store_id IS NULL, 'null', coalesce(t.status, 'unknown')) AS store_status
FROM sale_snapshots s
LEFT JOIN standings c ON c.table_name = 'customers' AND c.business_id = customer_id
LEFT JOIN standings p ON p.table_name = 'products' AND p.business_id = product_id
LEFT JOIN standings t ON t.table_name = 'stores' AND t.business_id = store_id
WHERE age = 1 AND (customer_status, product_status, store_status) <> ('current', 'current', 'current')
