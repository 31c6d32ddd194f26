WITH periods AS (
    SELECT DISTINCT ON (cal_date)
        cal_date AS t_date,
        CAST(fiscal_year AS INTEGER) AS fiscal_year,
        CAST(fiscal_month AS INTEGER) AS fiscal_month
    FROM calendar_snapshots
    WHERE age = 1
    ORDER BY cal_date, fiscal_year NULLS LAST, fiscal_month NULLS LAST
)
SELECT
    CASE grouping(fiscal_year, fiscal_month, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
    END AS total_level,
    fiscal_year,
    fiscal_month,
    store_id,
    count(*) AS sale_rows,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue
FROM star_sales_export LEFT JOIN periods USING (t_date)
GROUP BY ROLLUP (fiscal_year, fiscal_month, store_id)
