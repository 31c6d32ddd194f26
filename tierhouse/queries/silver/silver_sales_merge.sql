-- New keys are one valid choice: any unique ones above the old keys are right.
WITH changes AS (
    SELECT change_action, transaction_id, p.surrogate_key, c.surrogate_key, t.surrogate_key, t_date, quantity
    FROM sale_changes s
    JOIN customers_scd c ON c.customer_id = s.customer_id AND c.current_flag_status = 'True'
    JOIN products_scd p ON p.product_id = s.product_id AND p.current_flag_status = 'True'
    JOIN stores_scd t ON t.store_id = s.store_id AND t.current_flag_status = 'True'
),
outcomes AS (
    SELECT
        h.*,
        CASE
            WHEN bool_or(change_action = 'DELETE') THEN 'closed'
            WHEN bool_or(change_action = 'INSERT' AND h.current_flag_status = 'False') THEN 'reopened'
            ELSE 'kept'
        END AS outcome
    FROM sales_scd h LEFT JOIN changes c ON c.transaction_id = h.transaction_id
    GROUP BY ALL
)
SELECT * REPLACE (
    if(outcome = 'reopened', TIMESTAMP '2024-03-08 15:00', start_time) AS start_time,
    CASE outcome
        WHEN 'closed' THEN TIMESTAMP '2024-03-08 15:00' WHEN 'reopened' THEN TIMESTAMP '9999-12-31' ELSE end_time
    END AS end_time,
    CASE outcome
        WHEN 'closed' THEN 'False' WHEN 'reopened' THEN 'True' ELSE current_flag_status
    END AS current_flag_status
)
FROM outcomes
UNION ALL
SELECT
    (SELECT coalesce(max(surrogate_key), 0) FROM sales_scd) + row_number() OVER (),
    * EXCLUDE (change_action), TIMESTAMP '2024-03-08 15:00', TIMESTAMP '9999-12-31', 'True', 'inserted'
FROM changes c ANTI JOIN sales_scd h ON c.transaction_id = h.transaction_id
WHERE change_action = 'INSERT'
