-- What a legacy refresh inserts into customer bronze.
SELECT customer_id, customer_name, date_of_birth, max(loaded_at) AS loaded_at
FROM stg_customers ANTI JOIN customers_bronze USING (customer_id, customer_name, date_of_birth, loaded_at)
WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM customer_snapshots)
GROUP BY ALL
