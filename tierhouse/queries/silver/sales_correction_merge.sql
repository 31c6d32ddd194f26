-- New keys are one valid choice: any unique ones above the old keys are right.
WITH extracted AS (
    SELECT *, row_number() OVER () AS row_no FROM sale_snapshots WHERE age = 1 AND transaction_id IS NOT NULL
),
confirmed AS (
    SELECT surrogate_key, row_no
    FROM star JOIN extracted USING (transaction_id, customer_id, product_id, store_id)
    WHERE current_flag_status = 'True'
        AND star.t_date IS NOT DISTINCT FROM extracted.t_date
        AND star.quantity IS NOT DISTINCT FROM extracted.quantity
),
closing AS (
    SELECT *
    FROM sales_scd ANTI JOIN confirmed USING (surrogate_key)
    WHERE current_flag_status = 'True' AND EXISTS (FROM stg_sales)
)
SELECT *, 'kept' AS outcome FROM sales_scd ANTI JOIN closing USING (surrogate_key)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-03-08 15:00' AS end_time, 'False' AS current_flag_status), 'closed'
FROM closing
UNION ALL
SELECT
    (SELECT coalesce(max(surrogate_key), 0) FROM sales_scd) + row_number() OVER (),
    transaction_id, p.latest_key, c.latest_key, t.latest_key, t_date, quantity,
    TIMESTAMP '2024-03-08 15:00', TIMESTAMP '9999-12-31', 'True', 'inserted'
FROM extracted
ANTI JOIN confirmed USING (row_no)
JOIN latest_keys c ON c.table_name = 'customers' AND c.business_id = customer_id
JOIN latest_keys p ON p.table_name = 'products' AND p.business_id = product_id
JOIN latest_keys t ON t.table_name = 'stores' AND t.business_id = store_id
