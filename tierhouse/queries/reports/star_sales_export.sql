SELECT
    surrogate_key,
    transaction_id,
    t_date,
    CAST(date_trunc('month', t_date) AS DATE) AS sale_month,
    customer_id,
    customer_name,
    product_id,
    product_name,
    store_id,
    store_name,
    quantity,
    price,
    CAST(quantity * price AS DECIMAL(18, 2)) AS revenue
FROM star
WHERE current_flag_status = 'True'
