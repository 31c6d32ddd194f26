WITH days AS (
    SELECT DISTINCT age, load_day FROM product_snapshots
),
winners AS (
    SELECT DISTINCT ON (product_id, age) product_id, product_name, price, age, load_day
    FROM stg_products JOIN days ON load_day = CAST(loaded_at AS DATE)
    WHERE product_id IS NOT NULL
    ORDER BY loaded_at DESC, price DESC NULLS LAST, product_name DESC NULLS LAST
),
series AS (
    SELECT product_id, product_name, price, island, min(load_day) AS first_day, min(age) - 1 AS age
    FROM (
        SELECT *, age - row_number() OVER (PARTITION BY product_id, product_name, price ORDER BY age) AS island
        FROM winners
    )
    GROUP BY ALL
)
SELECT
    product_id,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY first_day) AS INTEGER) AS version_no,
    product_name,
    price,
    first_day + INTERVAL 9 HOUR AS start_time,
    coalesce(load_day + INTERVAL 9 HOUR, TIMESTAMP '9999-12-31') AS end_time,
    if(load_day IS NULL, 'True', 'False') AS current_flag_status
FROM series LEFT JOIN days USING (age)
