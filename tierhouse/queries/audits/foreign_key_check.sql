SELECT surrogate_key, 'customers' AS dim_name, transaction_id, customer_surrogate_key AS missing_key
FROM sales_scd
WHERE customer_surrogate_key NOT IN (SELECT surrogate_key FROM customers_scd)
UNION ALL
SELECT surrogate_key, 'products', transaction_id, product_surrogate_key
FROM sales_scd
WHERE product_surrogate_key NOT IN (SELECT surrogate_key FROM products_scd)
UNION ALL
SELECT surrogate_key, 'stores', transaction_id, store_surrogate_key
FROM sales_scd
WHERE store_surrogate_key NOT IN (SELECT surrogate_key FROM stores_scd)
