-- The good records of the product feed, typed.
SELECT
    fields[1] AS product_id,
    fields[2] AS product_name,
    try_cast(round(numbers[3], 2) AS DECIMAL(4, 2)) AS price,
    loaded_at
FROM judged_records
WHERE feed = 'products' AND reason IS NULL
