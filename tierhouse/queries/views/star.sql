-- Every silver sale with the dimension rows that its keys point to.
SELECT s.*, c.customer_id, c.customer_name, p.product_id, p.product_name, p.price, t.store_id, t.store_name
FROM sales_scd s
LEFT JOIN customers_scd c ON c.surrogate_key = s.customer_surrogate_key
LEFT JOIN products_scd p ON p.surrogate_key = s.product_surrogate_key
LEFT JOIN stores_scd t ON t.surrogate_key = s.store_surrogate_key
