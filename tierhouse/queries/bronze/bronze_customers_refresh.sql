SELECT *
FROM (FROM customers_bronze UNION ALL FROM unseen_customers)
WHERE (CAST(loaded_at AS DATE) <> (SELECT max(load_day) FROM customer_snapshots)) IS NOT TRUE
