SELECT
    transaction_id,
    p.surrogate_key AS product_surrogate_key,
    c.surrogate_key AS customer_surrogate_key,
    t.surrogate_key AS store_surrogate_key,
    t_date,
    quantity
FROM sale_snapshots s
JOIN customers_scd c ON c.customer_id = s.customer_id AND c.current_flag_status = 'True'
JOIN products_scd p ON p.product_id = s.product_id AND p.current_flag_status = 'True'
JOIN stores_scd t ON t.store_id = s.store_id AND t.current_flag_status = 'True'
WHERE age = 1
