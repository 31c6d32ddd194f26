WITH matches AS (
    SELECT 'customers' AS table_name, surrogate_key, customer_id AS business_id, current_flag_status, age
    FROM customers_scd JOIN customer_snapshots USING (customer_id, date_of_birth)
    UNION ALL
    SELECT 'products', surrogate_key, product_id, current_flag_status, age
    FROM products_scd JOIN product_snapshots USING (product_id)
    WHERE products_scd.price IS NOT NULL
    UNION ALL
    SELECT 'stores', surrogate_key, store_id, current_flag_status, age
    FROM stores_scd JOIN store_snapshots USING (store_id)
)
SELECT
    table_name,
    surrogate_key,
    business_id,
    count(*) FILTER (age = 2) AS deletes,
    count(*) FILTER (age = 1 AND current_flag_status = 'False') AS inserts
FROM matches
GROUP BY ALL
HAVING deletes + inserts >= 2
