WITH RECURSIVE versions AS (
    SELECT 'customers' AS table_name, surrogate_key, customer_id AS business_id, customer_name AS title,
        date_of_birth::VARCHAR AS detail, start_time, end_time, current_flag_status AS flag
    FROM customers_scd
    UNION ALL
    SELECT 'products', * REPLACE (price::VARCHAR AS price) FROM products_scd
    UNION ALL
    SELECT 'stores', surrogate_key, store_id, store_name, NULL, start_time, end_time, current_flag_status
    FROM stores_scd
),
touching AS (
    SELECT table_name, a.surrogate_key AS one, b.surrogate_key AS other
    FROM versions a JOIN versions b USING (table_name, business_id)
    WHERE a.title IS NOT DISTINCT FROM b.title AND a.detail IS NOT DISTINCT FROM b.detail
        AND a.start_time < a.end_time AND b.start_time < b.end_time
        AND a.start_time <= b.end_time AND b.start_time <= a.end_time
),
reached AS (
    SELECT table_name, surrogate_key, surrogate_key AS one FROM versions
    UNION
    SELECT table_name, surrogate_key, other FROM reached JOIN touching USING (table_name, one)
),
pointed_at AS (
    SELECT table_name, surrogate_key, count(*) AS n
    FROM (
        SELECT
            unnest(['customers', 'products', 'stores']) AS table_name,
            unnest([customer_surrogate_key, product_surrogate_key, store_surrogate_key]) AS surrogate_key
        FROM sales_scd
    )
    GROUP BY ALL
)
SELECT
    table_name,
    survivor AS surrogate_key,
    business_id,
    min(v.start_time) AS start_time,
    max(v.end_time) AS end_time,
    last(flag ORDER BY v.end_time, flag = 'True', v.surrogate_key) AS current_flag_status,
    count(*) AS merged_rows,
    coalesce(sum(n), 0)::BIGINT AS sale_rows
FROM versions v
JOIN (SELECT table_name, surrogate_key, min(one) AS survivor FROM reached GROUP BY ALL)
    USING (table_name, surrogate_key)
LEFT JOIN pointed_at USING (table_name, surrogate_key)
GROUP BY table_name, survivor, business_id
