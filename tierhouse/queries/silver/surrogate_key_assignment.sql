SELECT
    transaction_id,
    (SELECT coalesce(max(surrogate_key), 0) FROM sales_scd) + row_number() OVER (ORDER BY transaction_id)
        AS surrogate_key
FROM (SELECT transaction_id FROM stg_sales EXCEPT SELECT transaction_id FROM sales_scd)
WHERE transaction_id IS NOT NULL
