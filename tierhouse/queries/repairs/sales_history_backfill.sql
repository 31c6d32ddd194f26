WITH islands AS (
    SELECT
        *,
        age - row_number() OVER (
            PARTITION BY transaction_id, product_id, customer_id, store_id, t_date, quantity ORDER BY age
        ) AS island
    FROM sale_snapshots
    WHERE transaction_id IS NOT NULL
),
series AS (
    SELECT * EXCLUDE (load_day, age), min(load_day) AS first_day, min(age) - 1 AS age
    FROM islands
    GROUP BY ALL
)
SELECT
    * EXCLUDE (island, first_day, age, load_day),
    first_day + INTERVAL 15 HOUR AS start_time,
    coalesce(load_day + INTERVAL 15 HOUR, TIMESTAMP '9999-12-31') AS end_time,
    if(load_day IS NULL, 'True', 'False') AS current_flag_status
FROM series LEFT JOIN (SELECT DISTINCT age, load_day FROM sale_snapshots) USING (age)
