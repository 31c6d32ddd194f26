SELECT *
FROM (FROM sales_bronze UNION ALL FROM unseen_sales)
WHERE (
    CAST(loaded_at AS DATE) <> (SELECT max(load_day) FROM sale_snapshots)
    OR customer_id NOT IN (SELECT customer_id FROM customers_bronze)
) IS NOT TRUE
