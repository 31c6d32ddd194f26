WITH balances(table_name, rows_before, inserted, rows_after) AS (
    SELECT
        'customers',
        (SELECT count(*) FROM customers_bronze),
        (SELECT count(*) FROM unseen_customers),
        (SELECT count(*) FROM bronze_customers_refresh)
    UNION ALL
    SELECT 'products', 0, count(*), count(*) FROM bronze_products_refresh
    UNION ALL
    SELECT 'sales', (SELECT count(*) FROM sales_bronze), (SELECT count(*) FROM unseen_sales), count(*)
    FROM (FROM sales_bronze UNION ALL FROM unseen_sales)
    WHERE (
        CAST(loaded_at AS DATE) <> (SELECT max(load_day) FROM sale_snapshots)
        OR customer_id NOT IN (SELECT customer_id FROM bronze_customers_refresh)
    ) IS NOT TRUE
    UNION ALL
    SELECT 'stores', 0, count(*), count(*) FROM store_snapshots WHERE age = 1
    UNION ALL
    SELECT 'dimdates', 0, count(*), count(*) FROM bronze_dimdates_refresh
)
SELECT table_name, rows_before, inserted, rows_before + inserted - rows_after AS deleted, rows_after
FROM balances
