-- The good records of the sales feed, typed, with their origin.
SELECT
    file_path,
    modified_at,
    line_no,
    try_cast(round(numbers[1]) AS BIGINT) AS transaction_id,
    fields[2] AS product_id,
    fields[3] AS customer_id,
    fields[4] AS store_id,
    try_cast(fields[5] AS DATE) AS t_date,
    try_cast(round(numbers[6]) AS DECIMAL(2, 0)) AS quantity,
    loaded_at
FROM judged_records
WHERE feed = 'sales' AND reason IS NULL
