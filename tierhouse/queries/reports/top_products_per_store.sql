SELECT
    store_id,
    CAST(row_number() OVER (PARTITION BY store_id ORDER BY sum(revenue) DESC, product_id) AS INTEGER)
        AS product_rank,
    product_id,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
FROM star_sales_export
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY store_id, product_id
QUALIFY product_rank <= 10
