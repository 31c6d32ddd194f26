WITH sides AS (
    SELECT
        'customers' AS table_name,
        customer_id AS business_id,
        customer_name AS name,
        CAST(date_of_birth AS VARCHAR) AS detail,
        true AS extracted
    FROM customer_snapshots WHERE age = 1
    UNION
    SELECT 'customers', customer_id, customer_name, CAST(date_of_birth AS VARCHAR), false
    FROM customers_scd WHERE current_flag_status = 'True'
    UNION
    SELECT 'products', product_id, product_name, CAST(price AS VARCHAR), true
    FROM product_snapshots WHERE age = 1
    UNION
    SELECT 'products', product_id, product_name, CAST(price AS VARCHAR), false
    FROM products_scd WHERE current_flag_status = 'True'
    UNION
    SELECT 'stores', store_id, store_name, NULL, true FROM store_snapshots WHERE age = 1
    UNION
    SELECT 'stores', store_id, store_name, NULL, false FROM stores_scd WHERE current_flag_status = 'True'
)
SELECT
    table_name,
    business_id,
    CASE WHEN bool_and(extracted) THEN 'missing' WHEN bool_or(extracted) THEN 'different' ELSE 'leftover' END
        AS drift,
    count(*) FILTER (alone AND extracted) AS extract_only,
    count(*) FILTER (alone AND NOT extracted) AS silver_only
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, business_id, name, detail) = 1 AS alone FROM sides)
WHERE business_id IS NOT NULL
GROUP BY table_name, business_id
HAVING bool_or(alone)
