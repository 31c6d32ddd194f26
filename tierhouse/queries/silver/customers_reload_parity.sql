-- New keys are one valid choice: any unique ones above the old keys are right.
WITH changes AS (
    SELECT 'INSERT' AS change_action, * EXCLUDE (loaded_at) FROM unseen_customers
    UNION ALL
    SELECT 'DELETE', * EXCLUDE (loaded_at)
    FROM customers_bronze
    WHERE CAST(loaded_at AS DATE) <> (SELECT max(load_day) FROM customer_snapshots)
),
outcomes AS (
    SELECT
        h.*,
        CASE
            WHEN bool_or(change_action = 'DELETE') THEN 'closed'
            WHEN bool_or(change_action = 'INSERT' AND h.current_flag_status = 'False') THEN 'reopened'
            ELSE 'kept'
        END AS outcome
    FROM customers_scd h LEFT JOIN changes c ON c.customer_id = h.customer_id AND c.date_of_birth = h.date_of_birth
    GROUP BY ALL
)
SELECT * REPLACE (
    if(outcome = 'reopened', TIMESTAMP '2024-03-08 09:00', start_time) AS start_time,
    CASE outcome
        WHEN 'closed' THEN TIMESTAMP '2024-03-08 09:00' WHEN 'reopened' THEN TIMESTAMP '9999-12-31' ELSE end_time
    END AS end_time,
    CASE outcome
        WHEN 'closed' THEN 'False' WHEN 'reopened' THEN 'True' ELSE current_flag_status
    END AS current_flag_status
)
FROM outcomes
UNION ALL
SELECT
    (SELECT coalesce(max(surrogate_key), 0) FROM customers_scd) + row_number() OVER (),
    * EXCLUDE (change_action), TIMESTAMP '2024-03-08 09:00', TIMESTAMP '9999-12-31', 'True', 'inserted'
FROM changes c ANTI JOIN customers_scd h ON c.customer_id = h.customer_id AND c.date_of_birth = h.date_of_birth
WHERE change_action = 'INSERT'
