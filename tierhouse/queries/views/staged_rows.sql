-- The rows of all five staging tables, with the id and the business row as text.
SELECT
    'customers' AS table_name,
    loaded_at,
    customer_id AS id,
    to_json(row(*COLUMNS(* EXCLUDE (loaded_at)))) AS business_row
FROM stg_customers
UNION ALL
SELECT 'products', loaded_at, product_id, to_json(row(*COLUMNS(* EXCLUDE (loaded_at))))
FROM stg_products
UNION ALL
SELECT 'sales', loaded_at, CAST(transaction_id AS VARCHAR), to_json(row(*COLUMNS(* EXCLUDE (loaded_at))))
FROM stg_sales
UNION ALL
SELECT 'stores', loaded_at, store_id, to_json(row(*COLUMNS(* EXCLUDE (loaded_at))))
FROM stg_stores
UNION ALL
SELECT 'dimdates', loaded_at, CAST(date_id AS VARCHAR), to_json(row(*COLUMNS(* EXCLUDE (loaded_at))))
FROM stg_dimdates
