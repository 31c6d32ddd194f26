SELECT * EXCLUDE (loaded_at), max(loaded_at) AS loaded_at
FROM (FROM sales_bronze UNION ALL FROM stg_sales)
WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM sale_snapshots)
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers_bronze))
GROUP BY ALL
UNION ALL
SELECT * FROM sales_bronze WHERE NOT EXISTS (FROM stg_sales)
