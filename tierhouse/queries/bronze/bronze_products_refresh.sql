SELECT product_id, product_name, price, max(loaded_at) AS loaded_at
FROM stg_products
WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM product_snapshots)
GROUP BY ALL
