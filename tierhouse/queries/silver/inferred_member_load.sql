WITH members AS (
    SELECT table_name, id, last(surrogate_key ORDER BY current_flag_status = 'True', surrogate_key) AS best
    FROM (
        SELECT 'customers' AS table_name, customer_id AS id, surrogate_key, current_flag_status
        FROM customers_scd
        WHERE customer_id IS NOT NULL OR customer_name IS NULL AND date_of_birth IS NULL
        UNION ALL
        SELECT 'products', product_id, surrogate_key, current_flag_status
        FROM products_scd
        WHERE product_id IS NOT NULL OR product_name IS NULL AND price IS NULL
        UNION ALL
        SELECT 'stores', store_id, surrogate_key, current_flag_status
        FROM stores_scd
        WHERE store_id IS NOT NULL OR store_name IS NULL
    )
    GROUP BY ALL
)
SELECT
    s.* EXCLUDE (load_day, age),
    p.best AS product_old_key,
    c.best AS customer_old_key,
    t.best AS store_old_key
FROM sale_snapshots s
ANTI JOIN sales_scd USING (transaction_id)
LEFT JOIN members c ON c.table_name = 'customers' AND c.id IS NOT DISTINCT FROM customer_id
LEFT JOIN members p ON p.table_name = 'products' AND p.id IS NOT DISTINCT FROM product_id
LEFT JOIN members t ON t.table_name = 'stores' AND t.id IS NOT DISTINCT FROM store_id
WHERE age = 1 AND transaction_id IS NOT NULL
