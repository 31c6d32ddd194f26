SELECT * REPLACE (
    timezone('America/Chicago', timezone('UTC', start_time)) AS start_time,
    if(end_time = TIMESTAMP '9999-12-31', end_time, timezone('America/Chicago', timezone('UTC', end_time)))
        AS end_time
)
FROM sales_scd
