SELECT
    CAST(moment AS DATE) AS as_of,
    customer_id,
    surrogate_key,
    customer_name,
    date_of_birth,
    count(*) OVER (PARTITION BY moment, customer_id) AS valid_rows
FROM customers_scd
JOIN generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) AS months(moment)
    ON start_time <= moment AND end_time > moment
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY moment, customer_id ORDER BY start_time DESC, surrogate_key DESC) = 1
