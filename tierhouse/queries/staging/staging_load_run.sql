SELECT
    table_name,
    loaded_at,
    count(*) AS row_count,
    count(*) - count(id) AS null_id_rows,
    count(DISTINCT id) AS distinct_ids
FROM (
    SELECT 'customers' AS table_name, loaded_at, customer_id AS id FROM load_customers_feed
    UNION ALL
    SELECT 'products', loaded_at, product_id FROM load_products_feed
    UNION ALL
    SELECT 'sales', loaded_at, CAST(transaction_id AS VARCHAR) FROM load_sales_feed
    UNION ALL
    SELECT 'stores', loaded_at, store_id FROM load_stores_feed
    UNION ALL
    SELECT 'dimdates', loaded_at, CAST(date_id AS VARCHAR) FROM load_dimdates_feed
)
GROUP BY ALL
