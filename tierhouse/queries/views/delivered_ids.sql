-- The ids that each load day of the three dimensions holds, null included.
SELECT 'customers' AS dim_name, load_day, customer_id AS id FROM customer_snapshots
UNION
SELECT 'products', load_day, product_id FROM product_snapshots
UNION
SELECT 'stores', load_day, store_id FROM store_snapshots
