-- The good records of the customer feed, typed.
SELECT
    fields[1] AS customer_id,
    fields[2] AS customer_name,
    try_cast(fields[3] AS DATE) AS date_of_birth,
    loaded_at
FROM judged_records
WHERE feed = 'customers' AND reason IS NULL
