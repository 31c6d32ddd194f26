-- New keys are one valid choice: any unique ones above the old keys are right.
WITH extracted AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, date_of_birth
    FROM stg_customers
    WHERE customer_id IS NOT NULL AND CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM customer_snapshots)
    ORDER BY loaded_at DESC, customer_name DESC NULLS LAST, date_of_birth DESC NULLS LAST
),
staying AS (
    SELECT customer_id, max(surrogate_key) AS surrogate_key
    FROM customers_scd h JOIN extracted e USING (customer_id)
    WHERE current_flag_status = 'True'
        AND h.customer_name IS NOT DISTINCT FROM e.customer_name
        AND h.date_of_birth IS NOT DISTINCT FROM e.date_of_birth
    GROUP BY ALL
),
closing AS (
    SELECT *
    FROM customers_scd ANTI JOIN staying USING (surrogate_key)
    WHERE current_flag_status = 'True' AND EXISTS (FROM stg_customers)
)
SELECT *, 'kept' AS outcome FROM customers_scd ANTI JOIN closing USING (surrogate_key)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-03-08 09:00' AS end_time, 'False' AS current_flag_status), 'closed'
FROM closing
UNION ALL
SELECT
    (SELECT coalesce(max(surrogate_key), 0) FROM customers_scd) + row_number() OVER (),
    *, TIMESTAMP '2024-03-08 09:00', TIMESTAMP '9999-12-31', 'True', 'inserted'
FROM extracted ANTI JOIN staying USING (customer_id)
