-- The keys are one valid choice: any unique ones are right.
SELECT
    row_number() OVER () AS surrogate_key,
    transaction_id,
    t_date,
    quantity,
    customer_id,
    customer_name,
    product_id,
    price,
    store_id,
    TIMESTAMP '2024-03-08 15:00' AS start_time,
    TIMESTAMP '9999-12-31' AS end_time,
    'True' AS current_flag_status
FROM sale_snapshots
JOIN customer_snapshots USING (age, customer_id)
JOIN product_snapshots USING (age, product_id)
JOIN store_snapshots USING (age, store_id)
WHERE age = 1
