WITH today AS (
    SELECT * EXCLUDE (load_day) FROM customer_snapshots
),
yesterday AS (
    SELECT * REPLACE (age - 1 AS age) FROM today
)
SELECT load_day, change_action, customer_id, customer_name, date_of_birth
FROM (
    SELECT 'INSERT' AS change_action, * FROM (FROM today EXCEPT FROM yesterday)
    UNION ALL
    SELECT 'DELETE', * FROM (FROM yesterday EXCEPT FROM today)
)
JOIN (SELECT DISTINCT age, load_day FROM customer_snapshots) USING (age)
