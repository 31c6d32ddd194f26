-- What a legacy refresh inserts into sales bronze; load times aren't compared.
SELECT transaction_id, product_id, customer_id, store_id, t_date, quantity, max(loaded_at) AS loaded_at
FROM stg_sales
ANTI JOIN sales_bronze USING (transaction_id, product_id, customer_id, store_id, t_date, quantity)
WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM sale_snapshots)
GROUP BY ALL
