-- The rows of all four history tables, with the id as text.
SELECT
    'customers' AS table_name,
    customer_id AS business_id,
    surrogate_key,
    start_time,
    end_time,
    current_flag_status
FROM customers_scd
UNION ALL
SELECT 'products', product_id, surrogate_key, start_time, end_time, current_flag_status
FROM products_scd
UNION ALL
SELECT 'stores', store_id, surrogate_key, start_time, end_time, current_flag_status
FROM stores_scd
UNION ALL
SELECT 'sales', CAST(transaction_id AS VARCHAR), surrogate_key, start_time, end_time, current_flag_status
FROM sales_scd
