-- The good records of the four feeds with a history, each business row as one text.
SELECT
    'customers' AS table_name,
    CAST(loaded_at AS DATE) AS run_date,
    customer_id AS business_id,
    to_json(row(customer_id, customer_name, date_of_birth)) AS business_row,
    customer_id
FROM good_customers
UNION ALL
SELECT 'products', CAST(loaded_at AS DATE), product_id, to_json(row(product_id, product_name, price)), NULL
FROM good_products
UNION ALL
SELECT 'stores', CAST(loaded_at AS DATE), store_id, to_json(row(store_id, store_name)), NULL
FROM good_stores
UNION ALL
SELECT
    'sales',
    CAST(loaded_at AS DATE),
    CAST(transaction_id AS VARCHAR),
    to_json(row(transaction_id, product_id, customer_id, store_id, t_date, quantity)),
    customer_id
FROM good_sales
