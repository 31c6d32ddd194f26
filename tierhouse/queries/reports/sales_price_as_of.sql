SELECT
    s.* EXCLUDE (load_day, age),
    p.surrogate_key AS product_surrogate_key,
    p.price,
    CAST(quantity * p.price AS DECIMAL(18, 2)) AS revenue
FROM sale_snapshots s
LEFT JOIN products_scd p ON p.product_id = s.product_id
    AND p.start_time <= t_date + INTERVAL 12 HOUR AND p.end_time > t_date + INTERVAL 12 HOUR
WHERE age = 1
QUALIFY row_number() OVER (PARTITION BY s ORDER BY p.start_time DESC, p.surrogate_key DESC) = 1
